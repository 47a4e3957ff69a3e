"""URL parts, rules and the learned verdicts."""

from __future__ import annotations

from matrixframe.llm import url_filter

URLS = {
    None: ("", "", None), "": ("", "", None), "no scheme.org/x": ("", "", None), "a://B.Org": ("b.org", "", None),
    "http://x.ORG/En?q": ("x.org", "/En", "org/"), "http://org/": ("org", "/", "org/"), "http://xorg/": ("xorg", "/", None),
    "x://example.org/es/1#/y": ("example.org", "/es/1", "example.org/es/"), "x://a.example.org/en/12": ("a.example.org", "/en/12", "example.org/en/1"),
    "x://an-example.org/es/": ("an-example.org", "/es/", "org/"), "x://a.com/fr/a://b": ("a.com", "/fr/a://b", "com/fr/"),
    "x://a.com/en?/de/": ("a.com", "/en", None), "a\nb://É.com/de/\n": ("É.com", "/de/\n", "com/de/"),
}


def write(spark, folder, urls):
    rows = [(i, u, "h") for i, u in enumerate(urls)]
    spark.createDataFrame(rows, "page_id long, url string, host string").write.parquet(f"{folder}/pages.parquet")


def test_parts_and_rules(spark, tmp_path):
    write(spark, tmp_path, URLS)
    found = sorted(url_filter.judge_pages(spark, str(tmp_path)).collect())
    assert [(r.host, r.path, r.rule) for r in found] == list(URLS.values())
    assert all(r.verdict == url_filter.RULES[r.rule] for r in found if r.rule)
    assert all(r.verdict in ("allow", "block") for r in found)


def test_carries_verdicts_over(spark, tmp_path):
    urls = [f"http://s{i}.{t}/{p}/{i}" for i in range(120) for t, p in (("com", "fr"), ("com", "de"))]
    write(spark, tmp_path, urls + ["http://s5.net/fr/7", "http://s5.net/de/7"])
    found = {r.path + r.host[-3:]: r.verdict for r in url_filter.judge_pages(spark, str(tmp_path)).collect()}
    assert found["/fr/7net"] == "allow" and found["/de/7net"] == "block"


def test_no_pages(spark, tmp_path):
    write(spark, tmp_path, [])
    assert url_filter.judge_pages(spark, str(tmp_path)).count() == 0
