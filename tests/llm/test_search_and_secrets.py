"""Lexical search, secret scans and whitening against plain versions of themselves."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pairmill.llm import lexical_search, secret_scan, whitening
from pairmill.session import fresh_dir

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain_search(docs, items, k):
    """Scores every item against every document."""
    found = [(doc_id, Counter(TERM.findall((text or "").translate(SMALL)))) for doc_id, text in docs]
    found = [(doc_id, terms) for doc_id, terms in found if terms]
    n, total = len(found), sum(terms.total() for _, terms in found)
    holding = Counter(term for _, terms in found for term in terms)
    ranked = {}
    for item_id, text in items:
        scores = []
        for doc_id, terms in found:
            length, score = 75 + 25 * terms.total() * n // total, 0
            for term, times in Counter(TERM.findall(text.translate(SMALL))).items():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                score += times * weight * (10**9 * terms[term] // (1000 * terms[term] + 12 * length))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        ranked[item_id] = [(i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores)[:k])]
    return ranked


def found_by(rows):
    ranked = {}
    for row in sorted(rows, key=lambda row: (row.item_id, row.rank)):
        ranked.setdefault(row.item_id, []).append((row.rank, row.doc_id, row.score))
    return ranked


def test_search_finds_what_scoring_all_pairs_finds(spark, documents, odd):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "文字", "x1y"]

    def text(most):
        return " ".join(draw.choice(vocabulary) for _ in range(int(most ** draw.random()) + 1))

    rows = [(100 + i, text(400)) for i in range(700)]
    rows += [(2000 + i, rows[5][1]) for i in range(60)]  # a group of copies, so many equal scores
    items = [(i, text(40)) for i in range(30)] + [(90, "nowhere-to-be-found"), (91, "again AND id"), (92, "w1 w2 w1")]
    docs = documents(rows).union(odd.where("doc_id is null or doc_id <> 5"))
    table = spark.createDataFrame([*items, (92, "w1 w2 w1"), (93, None), (94, " ?! ")], "item_id long, text string")
    everything = [(row.doc_id, row.text) for row in docs.collect()]
    expected = {item: found for item, found in plain_search(everything, items, 20).items() if found}
    assert found_by(lexical_search.search(docs.repartition(3), table.withColumn("score", F.lit(1)), 20).collect()) == expected


def test_search_in_blocks_of_items_and_with_nothing_to_find(spark, documents, monkeypatch):
    docs = documents([(i, f"common word{i % 7} word{i % 3}") for i in range(50)])
    items = spark.createDataFrame([(i, f"word{i} common") for i in range(9)], "item_id long, text string")
    whole = found_by(lexical_search.search(docs, items, 5).collect())
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 4)
    assert found_by(lexical_search.search(docs, items, 5).collect()) == whole and len(whole) == 9
    assert lexical_search.search(documents([]), items, 5).count() == 0
    assert lexical_search.search(docs, items.where("false"), 5).count() == 0


#: Credentials made up for the test.
SECRETS = [(20, 'é🎉 password = "correct-horse-battery" and token=short'), (21, "AKIA" + "Z" * 14 + " AKIA" + "Z" * 13),
           (22, "token=password:abcdefghijklmnop"), (23, "0123456789abcdef0 0123456789abcde"),
           (24, "API_KEY: 0123456789abcdef0"), (25, "Secret=aaaaaaaaaaaa," * 300),
           (26, "-----BEGIN RSA PRIVATE KEY-----"), (27, 'é🎉 password = "correct-horse-battery" and token=short')]


def plain_secrets(text, rules=secret_scan.RULES):
    return sorted((m.start(), i, rule.kind, m.end()) for i, rule in enumerate(rules)
                  for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m[rule.group]) >= rule.least)


def test_secrets_of_every_version_are_found(spark, documents, odd):
    docs = documents(SECRETS).union(odd)
    rows = secret_scan.scan_secrets(docs, fresh_dir(spark, "ledger")).collect()
    assert len(rows) == docs.count()
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert all([tuple(x) for x in row.findings] == plain_secrets(texts[row.doc_id]) for row in rows)
    assert {len(row.findings) for row in rows if row.doc_id in (20, 25, 27)} == {1, 300}
    assert secret_scan.scan_secrets(documents([]), fresh_dir(spark, "ledger")).count() == 0


def test_only_new_contents_and_changed_rules_are_scanned(spark, documents):
    ledger = fresh_dir(spark, "ledger")

    def scanned():
        rows = secret_scan.read_ledger(spark, ledger).select("scan", F.explode("rules").alias("rule")).groupBy("scan", "rule")
        return Counter((row.rule, row["count"]) for row in rows.count().collect())

    rules = secret_scan.RULES[:2]
    first = secret_scan.scan_secrets(documents(SECRETS), ledger, rules).collect()
    assert scanned() == {("assign@1", 7): 1, ("access@1", 7): 1}
    again = secret_scan.scan_secrets(documents([*SECRETS, (40, SECRETS[0][1]), (41, "new")]), ledger, rules)
    assert {row.doc_id: row.findings for row in again.collect()}.items() >= {row.doc_id: row.findings for row in first}.items()
    assert scanned() == {("assign@1", 7): 1, ("access@1", 7): 1, ("assign@1", 1): 1, ("access@1", 1): 1}
    stricter = (rules[0]._replace(version=2, least=20), rules[1])
    found = {row.doc_id: row.findings for row in secret_scan.scan_secrets(documents(SECRETS), ledger, stricter).collect()}
    assert scanned()[("assign@2", 7)] == 1 and ("access@1", 14) not in scanned()
    assert all([tuple(x) for x in found[doc_id]] == plain_secrets(text, stricter) for doc_id, text in SECRETS)


def test_whitened_vectors_are_uncorrelated_and_exact(spark):
    draw = np.random.default_rng(4)
    values = np.round(draw.normal(0, 1, (300, 6)) @ draw.normal(0, 3, (6, 6)), 3)
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(values)]
    dropped = [(900, None), (901, [1.0] * 5 + [None]), (902, [math.nan] * 6), (903, [math.inf] + [0.0] * 5), (904, []), (905, [1.0] * 4)]
    table = spark.createDataFrame([*rows, rows[7], *dropped], "vec_id long, embedding array<double>").withColumn("row", F.lit("x"))
    found = whitening.whiten(table, components=4).toPandas()

    grid = np.floor(64 * np.array([x for _, x in [*rows, rows[7]]])) + 1_000_000
    centred, n = grid - grid.mean(axis=0), len(grid)
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ directions[:, ::-1] / np.sqrt(variances[::-1]))[:, :4]
    assert len(found) == 4 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    wide = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    assert np.allclose(np.abs(wide.to_numpy()), np.abs(expected[:300]), atol=1e-9)
    assert np.allclose(found.groupby("component")["explained"].first(), variances[::-1][:4] / variances.sum())
    whole = [[int(x) for x in row] for row in grid]
    sums = [sum(column) for column in zip(*whole, strict=True)]
    deviations = dict(zip(found["vec_id"], found["deviation"], strict=True))
    assert all(deviations[i] == sum((n * x - s) ** 2 for x, s in zip(whole[i], sums, strict=True)) for i in range(300))


def test_vectors_without_variance_give_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(table, components=2).count() == 0
    assert whitening.whiten(table.where("false"), components=2).count() == 0
    assert {row.component for row in whitening.whiten(table.union(spark.createDataFrame([(3, [5.0, 2.0])])), 2).collect()} == {1}
