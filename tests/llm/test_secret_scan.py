"""Secrets against a direct search of every text, and what a second scan still has to read."""

import hashlib
import re

import pytest

from tidemark.llm import secret_scan, skew

SCHEMA = "doc_id long, text string, secrets_of string"
# All credentials below are made up for the tests.
KEY = "AKIA" + "X7" * 8
TEXTS = [
    f"é\U0001f600 Password: hunter22 and {KEY}", "secret: token: abcdefg", 'API_KEY="a+b/c_d.e=f-" apikey=abc', "tokén token=12345 token=123456",
    "0123456789abcdef01234567", "0123456789abcdef0123456", "ſecret=abcdefgh toKen=abcdefgh", KEY[:-1], "x" + KEY + "AKIA", None, "",
    "-----BEGIN RSA PRIVATE KEY-----\nabc", "ftp://user:made-up@host", "passwd = 'deadbeefdeadbeefdeadbeef'", "plain " * 5000 + "secret=abcdef",
]


def expected(text):
    text, found = text or "", []
    for m in re.finditer(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[1]) >= 6:
            found.append((m.start(), 0, m.end(), "assign"))
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, sf0001, odd, folder):
    folder = odd if folder == "odd" else sf0001
    texts = dict(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
    found = secret_scan.secret_report(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        basic = expected(texts[row["doc_id"]])
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(sum(s.startswith(k) for s in basic) for k in ("assign", "access", "hex"))
        assert row["base_sha256"] == hashlib.sha256(",".join(basic).encode()).hexdigest()
        assert set(basic) <= set(row["spans"].split(",")) or not basic


@pytest.mark.parametrize("rows_per_task", [2, 2_000])
def test_places(spark, tmp_path, monkeypatch, rows_per_task):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    rows = [(i, text, "x") for i, text in enumerate(TEXTS * 3)] + [(None, TEXTS[0], None), (0, TEXTS[0], "x")]
    versions = spark.createDataFrame(rows, SCHEMA)
    assert secret_scan.update(versions, str(tmp_path / "ledger")) == len(TEXTS) - 1  # NULL is empty
    found = secret_scan.findings(versions, str(tmp_path / "ledger"))
    assert found.columns == [*versions.columns, "secrets"] and found.count() == len(rows)
    for row in found.collect():
        spans = [f"{s['kind']}:{s['start']}:{s['end']}" for s in row["secrets"]]
        assert [s for s in spans if s.split(":")[0] in ("assign", "access", "hex")] == expected(row["text"])
        assert any(s.startswith("private_key") for s in spans) == ("PRIVATE" in (row["text"] or ""))
        assert any(s.startswith("url_password") for s in spans) == ("made-up" in (row["text"] or ""))


def test_only_unseen_contents_and_rules_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    old, new = (spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA) for texts in (["a token=abcdefgh", "b"], ["b", "a token=abcdefgh", "c ABBA"]))
    rules = secret_scan.RULES[:1]
    assert secret_scan.update(old, ledger, rules) == 2 and secret_scan.update(old, ledger, rules) == 0
    assert secret_scan.update(new, ledger, rules) == 1  # "c" alone
    later = (secret_scan.Rule("assign", 2, "ABBA"), secret_scan.Rule("letter", 1, "^[ab]"))
    assert secret_scan.update(new, ledger, (*rules, *later)) == 3
    assert spark.read.parquet(ledger).where("size(rules) = 1").count() == 3  # the first rule did not run again
    kinds = lambda rules: {r["text"][0]: [(s["kind"], s["start"]) for s in r["secrets"]] for r in secret_scan.findings(new, ledger, rules).collect()}
    assert kinds(rules) == {"a": [("assign", 2)], "b": [], "c": []}
    assert kinds(later) == {"a": [("letter", 0)], "b": [("letter", 0)], "c": [("assign", 2)]}


def test_empty_table(spark, tmp_path):
    versions = spark.createDataFrame([], SCHEMA)
    assert secret_scan.update(versions, str(tmp_path / "ledger")) == 0
    assert secret_scan.findings(versions, str(tmp_path / "ledger")).count() == 0
