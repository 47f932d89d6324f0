"""Rules, word splits and verdicts on a few made-up addresses."""

from __future__ import annotations

from segmentkit.llm.url_filter import judge_addresses, split_names, word_counts


def test_names_split_into_known_words(spark):
    counts = spark.createDataFrame([("cheap", 50), ("pills", 40), ("the", 900), ("rest", 30), ("there", 60)], "word string, n long")
    names = spark.createDataFrame([("cheappills",), ("therest",), ("q",)], "name string")
    assert {r["name"]: r["words"] for r in split_names(names, counts).collect()} == {
        "cheappills": ["cheap", "pills"], "therest": ["the", "rest"], "q": ["q"]}


def test_names_split_alike_whatever_the_number_of_pages(spark):
    names = spark.createDataFrame([("xyzbet",), ("xyzpoker",), ("roads",), ("essex",), ("gardenbet",)], "name string")
    for times in (10, 50_000):
        text = "the garden of a house " * times
        pages = spark.createDataFrame([("<title>the garden</title><p>" + text,), (None,)], "html string")
        assert {r["name"]: r["words"] for r in split_names(names, word_counts(pages)).collect()} == {
            "xyzbet": ["xyzbet"], "xyzpoker": ["xyz", "poker"], "roads": ["roads"], "essex": ["essex"], "gardenbet": ["garden", "bet"]}


def test_words_are_counted_over_whole_pages(spark):
    pages = spark.createDataFrame([("<title>Roads</title><nav>Roads</nav><p><b>R</b>oads of &Eacute;vian</p><script>roads</script>",)], "html string")
    counts = {r["word"]: r["n"] for r in word_counts(pages).collect()}
    assert (counts["roads"], counts["of"], counts["évian"]) == (3, 1, 1)


def test_rules_and_model(spark):
    titles = ["the garden house and the win of free cheap days"] * 5
    rows = [(i, f"http://garden{i % 7}.example.net/en/{i}", f"<title>{titles[i % 5]}</title>") for i in range(60)]
    rows += [(100 + i, f"https://{h}.example.net/en/{i}?x=/de/", None) for i, h in enumerate(["casino-win", "cheappills", "www.freecasino", "winpills"])]
    rows += [(200, "https://WWW.Example.ORG/es/5", ""), (201, "http://example.org/en/12#a", ""), (202, "http://a.org/b", ""), (203, "http://a.org", ""),
             (204, "http://x.com/de/1?q", ""), (205, "http://casino.com/fr/1", ""), (206, None, None), (207, "no address", ""), (208, "http://notexample.org/es/", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = {r["page_id"]: r for r in judge_addresses(pages).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["verdict"] == "allow" and got[i]["rule"] is None for i in range(60))
    assert all(got[i]["verdict"] == "block" and got[i]["rule"] is None for i in range(100, 104))
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in range(200, 209)] == [
        ("www.example.org", "/es/5", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("a.org", "/b", "org/", "allow"), ("a.org", "", None, "allow"), ("x.com", "/de/1", "com/de/", "block"),
        ("casino.com", "/fr/1", "com/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("notexample.org", "/es/", "org/", "allow")]
    assert judge_addresses(pages.limit(0)).collect() == []
