import random

from rdfloom.llm import url_filters

CHANGES = "domain string, category string, changed_at int, listed boolean"


def test_every_capture_is_judged_by_the_entries_of_its_time(spark):
    rng = random.Random(2)
    names = ["example.org", "a.example.org", "b.a.example.org", "org", "other.net"]
    changes = [(rng.choice(names).upper(), rng.choice("xy"), rng.randrange(50), rng.random() < 0.6) for _ in range(60)]
    hosts = names + ["c.b.a.example.org", "notexample.org"]
    captures = [(i, f"http://{rng.choice(hosts)}/p", rng.randrange(-5, 60)) for i in range(300)]
    found = url_filters.judge(spark.createDataFrame(captures, "id int, url string, fetched_at int"),
                              spark.createDataFrame(changes + [(None, "x", 1, True), ("org", None, 1, True)], CHANGES))
    for r in found.collect():
        name, expected = r.url[7:-2], []
        for d in {c[0].lower() for c in changes}:
            for category in "xy":
                past = [(c[2], c[3]) for c in changes if c[0].lower() == d and c[1] == category and c[2] <= r.fetched_at]
                if past and max(past)[1] and (name == d or name.endswith("." + d)):
                    expected.append((d, category))
        assert [tuple(m) for m in r.matches] == sorted(expected) and r.blocked == bool(expected)


def test_odd_captures_and_empty_lists(spark):
    df = spark.createDataFrame([(None, 1), ("http://a.b/", None), ("x", 3), ("http://a.b/", 2)], "url string, fetched_at int")
    df = df.selectExpr("*", "'old' as blocked")
    changes = spark.createDataFrame([("b", "x", 1, True)], CHANGES)
    assert sorted(r.blocked for r in url_filters.judge(df, changes).collect()) == [False, False, False, True]
    assert not any(r.blocked for r in url_filters.judge(df, changes.limit(0)).collect())
    assert url_filters.judge(df.limit(0), changes).count() == 0
