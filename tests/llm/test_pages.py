"""Tests for WARC archives and URL filtering. All pages and hosts are synthetic."""

from __future__ import annotations

import base64
import hashlib
import io
from collections import Counter
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from meterhouse.llm import queries, urls, warc
from meterhouse.llm.seekable import SeekableReader
from tests.llm.samples import frame, generate_text, table, add_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_archive_round_trip_with_edge_cases(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [(n, f"http://a.test/{n}", generate_text(n, 200)) for n in range(10, 60)]
    rows += [
        (3, "http://a.test/x y\r\nPage-ID: 9", warc_like_html),
        (2, None, warc_like_html),
        (None, "", warc_like_html),
    ]
    rows += [
        (4, "u", None),
        (5, "u", ""),
        (6, "u", generate_text(1, 100_000)),
        *[(7, "u", "twice")] * 2,
    ]
    archive_dir = tmp_path / "my archive"
    pages_df = add_conflicting_columns(frame(spark, rows, PAGE_SCHEMA)).repartition(2)
    index_df = warc.write_archive(
        pages_df, str(archive_dir), frame_bytes=4000, bundle_bytes=8000
    )
    records = warc.read_archive(spark, str(archive_dir)).collect()

    refers_to = {3: 2, None: 2, 5: 4}
    actual = Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in records
    )
    assert actual == Counter(
        (n, len((html or "").encode()), digest(html), refers_to.get(n))
        for n, _, html in rows
    )
    payloads = {
        r.page_id: r.payload.decode() for r in records if r.record_type == "response"
    }
    assert payloads == {n: html or "" for n, _, html in rows if n not in refers_to}
    assert {r.url for r in records if r.page_id == 3} == {
        "http://a.test/x%20y%0D%0APage-ID:%209"
    }

    record = next(r for r in records if r.page_id == 33)
    record_ids_df = frame(
        spark, [(record.record_id,), ("unknown",), (None,)], "record_id string"
    )
    assert warc.read_archive(spark, str(archive_dir), record_ids_df).collect() == [
        record
    ]

    bundles = sorted((archive_dir / "bundles").iterdir())
    open_zstd = partial(
        zstandard.ZstdDecompressor().stream_reader, read_across_frames=True
    )
    sizes = [
        len(open_zstd(io.BytesIO(bundle.read_bytes())).read()) for bundle in bundles
    ]
    assert len(bundles) > 2 and sum(sizes) == sum(r.length for r in index_df.collect())
    with pytest.raises(ValueError):
        SeekableReader(pa.BufferReader(bundles[0].read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(archive_dir))

    # Orphaned bundles from failed tasks are not indexed, so reads ignore them.
    (archive_dir / "bundles" / "stray.warc.zst").write_bytes(bundles[0].read_bytes())
    assert warc.read_archive(spark, str(archive_dir)).count() == len(rows)


@pytest.mark.parametrize(
    ("payloads", "types"),
    [([], []), (["ab", "ab", "abc", "abc"], ["response"] * 3 + ["revisit"])],
)
def test_small_payloads_are_not_deduplicated(spark, tmp_path, payloads, types):
    pages_df = frame(
        spark, [(n, "u", html) for n, html in enumerate(payloads)], PAGE_SCHEMA
    )
    warc.write_archive(pages_df, str(tmp_path), min_revisit_bytes=3)
    records = warc.read_archive(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [r.record_type for r in records] == types


def test_archive_query_returns_every_page(spark, corpus):
    pages = table(corpus, "pages")
    expected = {
        p["page_id"]: (len(p["html"].encode()), digest(p["html"])) for p in pages
    }
    assert {
        r[0]: r[1:3] for r in queries.archived_pages(spark, corpus).collect()
    } == expected


def test_rule_matching_with_edge_case_urls(spark):
    expected = {
        "X://WWW.Example.COM/en/?b/c": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://a.b.example.com/en/#f": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "x://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://c.com?next=y://d.net/es/": ("c.com", "", None, "allow"),
        "x://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", "block"),
        "x://"
        + "a." * 5000
        + "net/es/": ("a." * 5000 + "net", "/es/", "net/es/", "block"),
        "x:///es/": ("", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = add_conflicting_columns(
        frame(spark, [(None, url, None) for url in expected] * 2, PAGE_SCHEMA)
    )
    rules_df = urls.create_rule_table(
        spark, [*queries.URL_RULES, ("allow", "net/fr/"), (None, None)]
    )
    actual = urls.classify_urls(pages_df, rules_df).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in actual} == expected
    assert len(actual) == 2 * len(expected)
    assert urls.classify_urls(frame(spark, [], PAGE_SCHEMA), rules_df).collect() == []


def test_trust_and_distrust_match_closed_form_solution(spark):
    links = {
        "good": ["friend", "careless"],
        "friend": ["good"],
        "spam": ["victim"],
        "farm": ["spam", "farm"],
        "feeder": ["farm"],
        "careless": ["scam"],
        "scam": [],
        "victim": [],
    }
    hosts = list(links)
    format_link = '<A class=x HREF="//{}.test/p">'.format
    html = {
        host: "".join(format_link(target.upper()) for target in links[host] * 2)
        for host in hosts
    }
    rows = [(0, f"http://{host}.test/", html[host]) for host in hosts]
    rules = [("allow", "good.test/"), ("block", "spam.test/"), ("block", "scam.test/")]
    actual = urls.classify_urls(
        frame(spark, rows, PAGE_SCHEMA), urls.create_rule_table(spark, rules), 0.2, 0.5
    )
    actual = {r.host.removesuffix(".test"): r for r in actual.collect()}

    def solve_scores(adjacency: np.ndarray, seeds: list[str]) -> list[float]:
        transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(len(hosts)) - 0.5 * transitions.T, np.isin(hosts, seeds)
        )

    adjacency = np.array(
        [[b in links[a] and a != b for b in hosts] for a in hosts], float
    )
    assert [actual[h].trust for h in hosts] == pytest.approx(
        solve_scores(adjacency, ["good"]), abs=0.005
    )
    expected_distrust = solve_scores(adjacency.T, ["spam", "scam"])
    assert [actual[h].distrust for h in hosts] == pytest.approx(
        expected_distrust, abs=0.005
    )
    blocked = {host for host in hosts if actual[host].verdict == "block"}
    assert blocked == {"spam", "scam", "farm", "feeder", "careless"}


def test_distrust_accumulates_at_link_farm_hub(spark, monkeypatch):
    monkeypatch.setattr(urls, "_SLICE_ARCS", 64)
    format_link = '<a href="//{}.test/">'.format
    farm_hosts = [f"farm{n}" for n in range(1000)]
    html = {
        "spam": "",
        "hub": "".join(map(format_link, farm_hosts)),
        **dict.fromkeys(farm_hosts, format_link("spam")),
    }
    html["news"] = "<p>" * 500_000 + "".join(map(format_link, ["a", "b", "c", "spam"]))
    pages_df = frame(
        spark, [(0, f"http://{host}.test/", html[host]) for host in html], PAGE_SCHEMA
    )
    actual = urls.classify_urls(
        pages_df, urls.create_rule_table(spark, [("block", "spam.test/")])
    ).collect()

    blocked = {r.host: r.distrust for r in actual if r.verdict == "block"}
    farm_distrust = {f"{host}.test": 0.85 / 1001 for host in farm_hosts}
    assert blocked == pytest.approx(
        {"spam.test": 1, "hub.test": 0.85**2 / 1.001, **farm_distrust}
    )
    assert [r.suspicion for r in actual if r.host == "news.test"] == pytest.approx(
        [0.85 / 4]
    )


def test_trust_propagates_to_end_of_long_chain(spark):
    edges_df = frame(
        spark, [(str(n), str(n + 1)) for n in range(52)], "source string, target string"
    )
    seeds_df = frame(
        spark, [("0", 1.0, 0.0)], "host string, trust double, distrust double"
    )
    actual = {
        r.host: r.trust
        for r in urls.propagate_trust(edges_df, seeds_df, damping=0.99).collect()
    }
    assert actual == pytest.approx({str(n): 0.99**n for n in range(53)})
    with pytest.raises(ValueError):
        urls.propagate_trust(edges_df, seeds_df, damping=1)


def test_url_query_applies_longest_matching_rule_to_every_page(spark, corpus):
    actual = queries.url_verdicts(spark, corpus).collect()
    parsed_urls = {
        page["page_id"]: urlsplit(page["url"]) for page in table(corpus, "pages")
    }
    expected = [
        (page_id, url.netloc.lower(), url.path) for page_id, url in parsed_urls.items()
    ]
    assert sorted((r.page_id, r.host, r.path) for r in actual) == sorted(expected)
    # With no cross-host links, a host's verdict depends only on the rules its other pages match.
    page_counts = Counter(r.host for r in actual)
    verdict_counts = Counter((r.host, r.verdict) for r in actual if r.rule)
    for r in actual:
        matching_rules = [
            (len(rule), rule, verdict)
            for verdict, rule in queries.URL_RULES
            for domain, _, path in [rule.partition("/")]
            if f".{r.host}".endswith(f".{domain}") and r.path.startswith(f"/{path}")
        ]
        n_blocked = verdict_counts[r.host, "block"]
        n_allowed = verdict_counts[r.host, "allow"]
        host_verdict = (
            "block"
            if 2 * n_blocked >= page_counts[r.host] and n_blocked > n_allowed
            else "allow"
        )
        assert (r.rule, r.verdict) == max(
            matching_rules, default=(0, None, host_verdict)
        )[1:]
