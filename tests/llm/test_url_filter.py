import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from stopclock.llm.bloom import build_cascade
from stopclock.llm.queries import page_verdicts
from stopclock.llm.statements import PAGE_VERDICTS
from stopclock.llm.url_filter import apply_url_rules
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import make_dataframe

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})
RULE_SCHEMA = pa.schema(
    {"host": pa.string(), "path": pa.string(), "verdict": pa.string()}
)

# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://EXAMPLE.Org/es/1",
    "http://example.org/ES/",
    "http://badexample.org/es/",
    "http://a.b.example.org/en/10#/es/",
    "http://org/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://Éxample.com/de/",
    "x?y://a.com/fr/ z\n/w",
    "http://a.net/?u=http://example.org/es/",
    "http://example.org/en/" + "1" * 100_000,
    "http://" + "a." * 5000 + "org/",
]


def test_bloom_cascade_is_exact_over_key_universe(spark):
    universe = spark.range(50_000).select(col("id").cast("string").alias("key"))
    cascade = build_cascade(
        universe.filter(col("key").endswith("07")), universe, error_rate=1 / 4
    )
    keys = [str(i) for i in range(50_000)]
    assert cascade.contains(pa.array(keys)).tolist() == [
        key.endswith("07") for key in keys
    ]
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 4 * 500


@pytest.mark.parametrize("rules_per_pass", [1000, 25])
def test_applies_longest_matching_rule_without_join(spark, rules_per_pass):
    rng = random.Random(1)

    def generate_host_and_path():
        return ".".join(rng.choices("ab", k=rng.randint(2, 4))), "/" + "".join(
            rng.choices("x/", k=rng.randrange(4))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    url_parts = [generate_host_and_path() for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(host_suffix + path_prefix), verdict, host_suffix + path_prefix)
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        expected.append((page_id, rule, verdict))
    pages = make_dataframe(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
        PAGE_SCHEMA,
    )
    pages = pages.withColumns({"rule": lit(1), "key": lit("x")})
    actual = apply_url_rules(
        pages,
        make_dataframe(spark, [*rules, (None, "/", "block")], RULE_SCHEMA),
        "block",
        rules_per_pass,
    )
    assert_rows_equal(actual.select("page_id", "rule", "verdict"), expected)
    assert "Join" not in actual._jdf.queryExecution().optimizedPlan().toString()


def test_empty_inputs_null_paths_and_unknown_verdicts(spark):
    pages = make_dataframe(spark, [(1, "http://a.org")], PAGE_SCHEMA)
    rules = make_dataframe(spark, [("A.org", None, "block")], RULE_SCHEMA)
    assert_rows_equal(
        apply_url_rules(pages, rules).drop("url"), [(1, "a.org", "", "a.org", "block")]
    )
    assert_rows_equal(
        apply_url_rules(pages, make_dataframe(spark, [], RULE_SCHEMA)).drop("url"),
        [(1, "a.org", "", None, "allow")],
    )
    assert not apply_url_rules(make_dataframe(spark, [], PAGE_SCHEMA), rules).collect()
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(
            pages, make_dataframe(spark, [("org", "/", "maybe")], RULE_SCHEMA)
        )


def test_verdicts_match_reference_sql(spark, small_feed, tmp_path):
    edge_case_pages = pa.table(
        [[None, *range(len(EDGE_CASE_URLS) - 1)] * 2, EDGE_CASE_URLS * 2],
        schema=PAGE_SCHEMA,
    )
    base_pages = pq.read_table(
        f"{small_feed}/pages.parquet", columns=PAGE_SCHEMA.names
    ).cast(PAGE_SCHEMA)
    pq.write_table(
        pa.concat_tables([base_pages, edge_case_pages]), tmp_path / "pages.parquet"
    )
    assert_matches_sql(
        page_verdicts(spark, str(tmp_path)), PAGE_VERDICTS, str(tmp_path)
    )
