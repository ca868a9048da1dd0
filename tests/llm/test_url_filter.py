from random import Random

import numpy as np
import pyarrow as pa
import pytest

from streetledger.llm import queries, url_filter
from tests.support.comparing import (
    assert_matches_specification,
    assert_same_rows,
    collect_tuples,
)

RULE_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}


@pytest.fixture
def judge(frame, table):
    def apply_rules(rules, urls, **options):
        index = url_filter.compile_rules(
            frame(RULE_SCHEMA, *(dict(zip(RULE_SCHEMA, rule)) for rule in rules))
        )
        return url_filter.apply_url_rules(
            table({"url": "string"}, [(url,) for url in urls]), index, **options
        )

    return apply_rules


def test_sample_page_verdicts_match_specification(spark, sample_dir):
    assert_matches_specification(
        queries.filter_page_urls(spark, sample_dir), "filter_page_urls", sample_dir
    )


def test_handles_edge_case_urls_and_rules(judge):
    rules = [
        *[("Test", "/", "block")] * 2,
        ("a.test", "/ok", "allow"),
        ("test", "/ok/x", "block"),
        ("both.example", None, "allow"),
        ("both.example", "", "block"),
        (None, "/", "block"),
        ("example", "no-slash", "block"),
        ("example", "/", None),
    ]
    long_host = "x." * 50_000 + "a.test"
    long_path = "/ok" + "y" * 500_000
    expected = [
        *[(None, "", "", None, "allow")] * 2,
        ("", "", "", None, "allow"),
        ("a.test/", "", "", None, "allow"),
        ("http://a.test", "a.test", "", None, "allow"),
        ("http://A.TEST/OK?u=http://b/", "a.test", "/OK", "test/", "block"),
        ("http://É.a.test/okay#/", "É.a.test", "/okay", "a.test/ok", "allow"),
        ("http://a.test/ok/x", "a.test", "/ok/x", "a.test/ok", "allow"),
        ("http://ba.test/ok", "ba.test", "/ok", "test/", "block"),
        ("http://both.example?q", "both.example", "", "both.example", "block"),
        ("http://example/", "example", "/", None, "allow"),
        (f"://{long_host}{long_path}", long_host, long_path, "a.test/ok", "allow"),
    ]
    verdicts_df = judge(rules, [url for url, *_ in expected])
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert collect_tuples(verdicts_df.select("row", "decision").distinct()) == [
        ("row", "decision")
    ]


def test_multi_segment_rule_index_matches_brute_force(judge, monkeypatch):
    monkeypatch.setattr(url_filter, "SEGMENT_BYTES", 2_000)
    rng = Random(0)

    def generate_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("é/x", k=rng.randint(0, max_parts)))

    rules = {
        generate_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(120)
    }
    expected = []
    for host, path in (generate_host_and_path(4) for _ in range(400)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                f"http://{host}{path}",
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )
    verdicts_df = judge(
        [(*rule, verdict) for rule, verdict in rules.items()],
        [url for url, *_ in expected],
    )
    assert_same_rows(verdicts_df.select("url", "rule", "verdict"), expected)


def test_executors_write_rule_files_even_with_empty_segments(spark, judge, monkeypatch):
    def fail_on_driver(*args):
        raise AssertionError("Rules were handled outside a task.")

    with monkeypatch.context() as patch:
        patch.setattr(url_filter, "SEGMENT_BYTES", 16)
        patch.setattr(type(spark.range(0)), "toArrow", fail_on_driver)
        patch.setattr(url_filter.Folder, "write", fail_on_driver)
        verdicts_df = judge(
            [("a", "/x", "block"), ("b", "/", "block")],
            ["http://a/x", "http://a/y", "http://b/"],
        )
    assert_same_rows(
        verdicts_df.select("rule", "verdict"),
        [("a/x", "block"), (None, "allow"), ("b/", "block")],
    )


def test_probe_segment_resolves_hash_collisions():
    segment = pa.record_batch({"digest": [1, 7, 7], "key": [b"a", b"b", b"c"]})
    probe_indices, row_indices = url_filter.probe_segment(
        segment, pa.array([b"c", b"d", b"b", b"e"]), np.array([7, 7, 7, 9])
    )
    assert list(zip(probe_indices, row_indices)) == [(0, 2), (2, 1)]


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(judge):
    assert collect_tuples(
        judge([], ["http://a/"], default="block").select("rule", "verdict")
    ) == [(None, "block")]
    assert judge([("a", "/", "block")], []).collect() == []
