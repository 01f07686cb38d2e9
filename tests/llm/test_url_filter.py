import random

from sentibar.llm import url_filter


def expected_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, tail = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = tail[:min([tail.find(c) for c in "?#" if c in tail] or [len(tail)])]
    fits = []
    for verdict, rule in url_filter.RULES:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, max(fits)[1:] if fits else None


def test_rules_on_tables_and_odd_addresses(spark, medium, odd):
    # Addresses below are made up for the test.
    made = [None, "", "no scheme", "http://", "HTTP://A.NET", "http://a.net/", "x://net/?a",
            "http://knet/", "http://W.example.NET/en/x#y", "http://example.com?/de/", "a://b://c.org/fr/"]
    frames = [spark.read.parquet(f"{f}/pages.parquet").select("page_id", "url") for f in (medium, odd)]
    frames.append(spark.createDataFrame(list(enumerate(made)), "page_id long, url string"))
    for pages in frames:
        urls = {r.page_id: r.url for r in pages.collect()}
        rows = url_filter.judge(pages).collect()
        assert len(rows) == len(urls)
        for r in rows:
            host, path, rule = expected_rule(urls[r.page_id])
            assert (r.host, r.path) == (host, path)
            assert r.rule == (rule[0] if rule else None)
            assert r.verdict in ("allow", "block") and (not rule or r.verdict == rule[1])
            assert host or r.verdict == "allow"
    assert url_filter.judge(frames[0].limit(0)).count() == 0


def test_spelling_decides_where_no_rule_does(spark):
    random.seed(2)
    word = lambda letters: "".join(random.choice(letters) for _ in range(12))
    rows = []
    for i in range(400):
        good = i % 2 == 0
        rule = {True: ".org/fr/", False: ".net/"}[good] if i < 200 else ".info/"
        rows.append((i, "http://" + word("aeiou" if good else "xyzqk") + rule + word("aeiou" if good else "xyzqk")))
    got = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string")).where("page_id >= 200")
    right = sum((r.verdict == "allow") == (r.page_id % 2 == 0) for r in got.collect())
    assert right >= 195


def test_unseen_characters_say_nothing_however_many_sequences_are_known(spark):
    # Addresses below are made up for the test.
    random.seed(3)
    word = lambda: "".join(chr(0x4E00 + random.randrange(300)) for _ in range(40))
    rows = [(word(), "block" if i % 2 else "allow") for i in range(4000)]
    model = url_filter.fit(spark.createDataFrame(rows, "spelling string, verdict string"))
    unseen = spark.createDataFrame([(1, "abcdefghijklmnopqrstuvwxyz")], "page_id long, spelling string")
    assert abs(url_filter.score(unseen, model).first().likeness) < 1e-12
