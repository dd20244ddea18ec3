"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql.functions import col, lit, struct, transform

from stopclock.llm.identifiers import IDENTIFIER_KINDS, find_identifiers, has_identifier
from stopclock.llm.queries import personal_data_spans
from stopclock.llm.sanitise import find_personal_data, sanitise
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_edge_case_rows, make_dataframe, read_table_rows


def extract_digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def find_reference_spans(text):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, is_valid) in enumerate(PII_RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [
        (IDENTIFIER_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


def test_identifiers_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        *"a_@.-+( \né\U0001f600",
        "1",
        "00",
        "255",
        "256",
        "1.2.3.4",
        "x@y.z",
        "4111 1111 1111 1111",
        "+1 555-0100",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "0" * 40 + "1.2.3.4",
        "9" * 40 + ".2.3.4",
        "1.2.3.4@5.6.7.8",
    ]
    spans = transform(
        find_identifiers(col("text")),
        lambda span: struct(span["kind"], span["start"], span["end"]),
    )
    actual = make_dataframe(spark, enumerate(texts)).select(
        "doc_id", spans, has_identifier(col("text"))
    )
    assert_rows_equal(
        actual,
        [
            (doc_id, find_reference_spans(text), bool(find_reference_spans(text)))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_generalises_or_redacts_identifying_terms_and_keeps_common_terms(spark):
    filler = "and so on " * 10
    rows = [
        (doc_id, f"please write to kowtow{doc_id} or call, {filler}")
        for doc_id in range(10, 70)
    ]
    rows += [
        (1, f"please write to Kowalczyk, Zyxwood: zk@mail.example {filler} KOWALCZYK"),
        (2, "call Kowalczyk or Zyxwood ZK@mail.example Onceonly"),
        (3, "Loner l@mail.example"),
        (3, "Loner l@mail.example"),
    ]
    actual = find_personal_data(make_dataframe(spark, rows))
    assert_rows_equal(
        actual.where("sanitised != text OR size(spans) > 0").select(
            "doc_id", "sanitised", "spans.kind"
        ),
        [
            (
                1,
                f"please write to kow*, [REDACTED]: [EMAIL] {filler} kow*",
                ["term", "term", "email", "term"],
            ),
            (
                2,
                "call kow* or [REDACTED] [EMAIL] [REDACTED]",
                ["term", "term", "email", "term"],
            ),
            *[(3, "[REDACTED] [EMAIL]", ["term", "email"])] * 2,
        ],
    )
    assert not re.search(
        "Python|Pandas|Arrow", actual._jdf.queryExecution().executedPlan().toString()
    )


def test_term_cooccurring_with_entity_in_one_text_is_scored_by_disclosure_risk(spark):
    # Synthetic names and email addresses.
    cases = [
        ("write to Quillon q@mail.example", "write to [REDACTED] [EMAIL]"),
        *[("write to Vexley v@mail.example", "write to [REDACTED] [EMAIL]")] * 20,
        *[("write to us", "write to us")] * 50,
        ("write to Ulmsted", "write to Ulmsted"),
    ]
    actual = find_personal_data(
        make_dataframe(spark, enumerate(text for text, _ in cases))
    )
    assert_rows_equal(actual.select("text", "sanitised"), cases)


def test_term_entity_cooccurrence_ignores_distance(spark):
    # Synthetic messages. One name is always far from its email address; the other is adjacent to it only once.
    body = "and so on " * 50
    cases = [
        (f"Quillon {body} q@mail.example", f"[REDACTED] {body} [EMAIL]"),
        *(
            (f"Vexley {body * n} v@mail.example", f"[REDACTED] {body * n} [EMAIL]")
            for n in range(6)
        ),
        *[(body, body)] * 50,
    ]
    actual = find_personal_data(
        make_dataframe(spark, enumerate(text for text, _ in cases))
    )
    assert_rows_equal(actual.select("text", "sanitised"), cases)


def sanitise_with_reference(texts):
    """Score all (email, word) pairs. Texts must hold only emails and lower-case words of four or more letters."""
    term_counts = Counter()
    pair_counts = Counter()
    entity_weights = Counter()
    for text in texts:
        term_counts.update(set(re.findall("[a-z0-9]+", text)))
        words = set(text.split())
        for entity, word in (
            (left, right)
            for left in words
            for right in words
            if "@" in left and "@" not in right
        ):
            pair_counts.update([(entity, word), (entity, f"{word[:3]}*")])
            entity_weights[entity] += 1
    total_count = term_counts.total()
    term_counts.update(
        [f"{word[:3]}*" for word in term_counts.elements() if len(word) > 3]
    )

    def sanitise_word(word, entities):
        for candidate in (word, f"{word[:3]}*"):
            probabilities = (
                (
                    pair_counts[entity, candidate] / term_counts[candidate],
                    entity_weights[entity] / total_count,
                )
                for entity in entities
            )
            if all(
                math.log(posterior / prior) < -0.9 * math.log(prior)
                for posterior, prior in probabilities
            ):
                return candidate
        return "[REDACTED]"

    return [
        " ".join(
            (
                "[EMAIL]"
                if "@" in word
                else sanitise_word(word, re.findall(r"\S+@\S+", text))
            )
            for word in text.split()
        )
        for text in texts
    ]


def test_sanitised_texts_match_brute_force_reference(spark):
    # Synthetic words and email addresses. Some addresses always co-occur, others only occasionally.
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(900)]
    frequencies = [1 / rank for rank in range(1, len(words) + 1)]
    texts = []
    for _ in range(300):
        user_ids = rng.choices(
            range(40), frequencies[:40], k=rng.choice([0, 0, 0, 1, 3])
        )
        emails = [
            f"u{user_id}x{mailbox}@mail.example"
            for user_id in user_ids
            for mailbox in range(1 + user_id % 3)
        ]
        texts += [
            " ".join(rng.choices(words, frequencies, k=rng.randrange(40)) + emails)
        ] * rng.choice([1, 1, 3])
    expected = sanitise_with_reference(texts)
    assert any("*" in text for text in expected) and any(
        "[REDACTED]" in text for text in expected
    )
    assert_rows_equal(
        find_personal_data(make_dataframe(spark, enumerate(texts))).select(
            "doc_id", "sanitised"
        ),
        enumerate(expected),
    )


def test_redacts_all_names_in_large_contact_list(spark):
    # A synthetic contact list with 400 million (name, email) pairs.
    entries = range(20_000)
    text = " ".join(
        [*(f"name{i}" for i in entries), *(f"u{i}@mail.example" for i in entries)]
    )
    expected = " ".join(["[REDACTED]"] * len(entries) + ["[EMAIL]"] * len(entries))
    assert_rows_equal(
        sanitise(make_dataframe(spark, [(1, text)])).select("text"), [(expected,)]
    )


def test_handles_edge_case_rows_overlapping_spans_and_long_runs(spark):
    redaction_cases = [
        (
            "\U0001f600 1.2.3.4@mail.example\ufeff end",
            "\U0001f600 [EMAIL]\ufeff [REDACTED]",
        ),
        ("x +4222222222222 y", "x [PHONE] [REDACTED]"),
        ("+1 555 010 0199.1.1.1x@a.b", "[PHONE][EMAIL]"),
        (
            "a" * 200_000 + " @ " + "1 " * 100_000 + "x 8.8.8.8",
            "[REDACTED] @ " + "1 " * 100_000 + "x [IP]",
        ),
        (
            "; ".join(f"u{i}@mail.example" for i in range(5000)),
            "; ".join(["[EMAIL]"] * 5000),
        ),
    ]
    documents = make_dataframe(
        spark, [*make_edge_case_rows(), *((None, text) for text, _ in redaction_cases)]
    )
    documents = documents.select(
        "doc_id",
        "text",
        *(lit(1).alias(name) for name in ("spans", "row", "text_digest")),
    )
    expected = [
        *make_edge_case_rows(),
        *((None, redacted) for _, redacted in redaction_cases),
    ]
    assert_rows_equal(sanitise(documents), [(*row, 1, 1, 1) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert not sanitise(make_dataframe(spark, [])).collect()


def test_full_corpus_identifiers_match_reference_and_clean_documents_have_no_spans(
    spark, medium_feed
):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, medium_feed).collect()
    }
    for doc_id, text in read_table_rows(medium_feed, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        span_labels = [":".join(map(str, span)) for span in spans]
        assert rows_by_id[doc_id][1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        )
        assert (
            rows_by_id[doc_id].base_sha256
            == hashlib.sha256(",".join(span_labels).encode()).hexdigest()
        )
        assert [
            label
            for label in rows_by_id[doc_id].spans.split(",")
            if not label.startswith("term")
        ] == (span_labels or [""])
