"""Delay and travel time models: fitting, scoring, saving and evaluation."""
