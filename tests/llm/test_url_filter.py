"""URL rules against plain Python, and the learned verdicts on held-out URLs."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwatch.llm.url_filter import ALLOW, BLOCK, Rule, apply_rules, host_and_path, judge_urls, learn_urls

RULES = [Rule(ALLOW, "com/"), Rule(BLOCK, "example.com/en/"), Rule(ALLOW, "www.example.com/en/"), Rule(BLOCK, "net/es/")]
ODD = [None, "", "no scheme/en/", "://", "http://COM", "http://com/", "http://telecom/", "HTTPS://WWW.Example.COM/en/x?y=http://net/es/",
       "http://Example.com/en/", "http://Example.com/EN/", "http://example.com/en", "x://a.net/es/#/en/", "a://b://net/es/", "http://é.net?q/es/",
       "http://net\n/es/1", "http://a.com/" + "long/" * 20_000]


def _plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fit = [(len(r.place), r) for r in RULES if f".{host}".endswith("." + r.place.split("/", 1)[0]) and path.startswith("/" + r.place.split("/", 1)[1])]
    rule = max(fit)[1] if fit else Rule(None, None)
    return host, path, rule.place, rule.verdict


def test_rules_match_plain_python(spark):
    table = spark.createDataFrame([(u, "x") for u in ODD], "url string, label string")
    got = apply_rules(table, RULES).select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((u, *_plain(u))) for u in ODD)
    assert apply_rules(table, []).where("rule IS NOT NULL OR verdict IS NOT NULL").isEmpty()


@pytest.fixture(scope="module")
def known(spark):
    """Made-up URLs: blocked are those of one site, and those with long numbers in their path."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(4000):
        site, folder, long = rng.choice(["good.org", "fine.com", "bad.biz", "so-so.net"]), rng.choice(["en", "fr"]), rng.random() < 0.3
        number = str(rng.integers(10 ** 15, 10 ** 16)) if long else "page" + "".join(rng.choice(list("abcdefgh"), 6))
        rows.append((i, f"https://www.{site}/{folder}/{number}", BLOCK if site == "bad.biz" or long else ALLOW))
    table = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    host, path = host_and_path(F.col("url"))
    return table.withColumns({"host": host, "path": path})


def test_verdicts_are_learned(spark, known):
    model = learn_urls(known.where("page_id < 3000"))
    judged = judge_urls(known.where("page_id >= 3000").withColumnRenamed("verdict", "truth").withColumn("verdict", F.lit(None).cast("string")), model)
    assert judged.agg(F.avg((F.col("verdict") == F.col("truth")).cast("int"))).first()[0] > 0.97
    odd = judge_urls(apply_rules(spark.createDataFrame([(u,) for u in ODD], "url string"), RULES), model)
    assert odd.count() == len(ODD) and odd.where("verdict IS NULL OR score IS NULL").isEmpty()


def test_without_known_urls(known):
    assert learn_urls(known.limit(0)) is None and learn_urls(known.where("verdict = 'block'")) is None
    judged = judge_urls(known.withColumn("verdict", F.lit(None).cast("string")), None)
    assert judged.where("verdict <> 'allow'").isEmpty() and judge_urls(known.limit(0), None).count() == 0
