"""Corpus operators on inputs at their limits: long templates, long texts, many finds, clashing names."""

import random
import re

import pytest
from pyspark.sql import functions as F

from dockflow.llm import credentials, curve_shards, language, licenses, ratings, training_order
from dockflow.llm.graphs import CLEANUP_SETTING, stored


def test_long_templates_match_wherever_they_stand(spark):
    # Made-up notices of 70 and 200 different words among others.
    templates = {" ".join(f"{name}{k}" for k in range(n)): name for name, n in (("short", 5), ("long", 70), ("longest", 200))}
    texts = [f"{'x ' * (17 * k)}{notice}{' y' * 90}" for k in range(16) for notice in templates]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan(docs, templates=templates).collect()}
    assert got == {k: (list(templates.values())[k % 3], 1.0) for k in range(len(texts))}


def test_ngrams_of_long_texts_are_those_of_the_whole(monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aàbC ,.\n1  ", k=rng.randint(0, 400))) for _ in range(200)] + ["a" * 300, " " * 300, " " * 90 + "ab"]
    whole = [language.ngram_counts(t) for t in texts]
    monkeypatch.setattr(language, "_WINDOW", 20)
    for text, (grams, counts) in zip(texts, whole):
        cut = language.ngram_counts(text)
        assert (cut[0].tolist(), cut[1].tolist()) == (grams.tolist(), counts.tolist())


def test_strings_that_begin_alike_are_told_apart(spark):
    names = [f"https://example.org/{k:03d}" for k in range(64)]
    docs = spark.createDataFrame([(n, ) for n in names for _ in range(3)] + [(None, )], "source string").repartition(4)
    bins = {r.source: r.bin for r in docs.withColumn("bin", curve_shards.curve_column(docs, ["source"])).collect()}
    assert [bins[n] for n in names] == [k // 4 for k in range(64)] and bins[None] == 0


def test_large_token_ids_are_refused(odd_docs, scratch):
    path = f"{scratch}/vocabulary.json"
    with open(path, "w") as f:
        f.write('{"version": "1.0", "added_tokens": [], "model": {"type": "WordLevel", "vocab": {"a": 65536}, "unk_token": "a"}}')
    with pytest.raises(ValueError, match="16-bit"):
        training_order.ordered_records(odd_docs, path)


@pytest.mark.parametrize("grade", [0, 2])
def test_labels_of_one_grade(odd_docs, grade):
    model = ratings.learn(odd_docs, odd_docs.select("doc_id", F.lit(grade).alias("grade")))
    rows = ratings.rate(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(abs(r.expected_grade - grade) < 0.1 for r in rows)


def test_redaction_keeps_columns_of_any_name(spark):
    names = ["key", "base", "free", "long", "added", "row", "class", "step", "value", "a.b"]
    # A made-up secret.
    docs = spark.createDataFrame([(1, "token=abcdefghijk", *names), (2, None, *names)], ["doc_id", "text", *names])
    clean = credentials.redact(docs)
    assert clean.columns == docs.columns
    assert sorted(map(tuple, clean.collect())) == [(1, "[SECRET]", *names), (2, None, *names)]


def test_many_secrets_in_one_text(spark):
    # Made-up secrets, and long words that touch none of them.
    text = " ".join(f"token=abcdefgh{k:05d} {'wordsandwordsandwords' if k % 2 else 'x'}" for k in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row, clean = credentials.scan(docs).first(), credentials.redact(docs).first()
    assert row.n_assign == 20_000
    places = [(m.start(), m.end()) for m in re.finditer(r"token=\w+", text)]
    assert row.spans == ",".join(f"assign:{a}:{b}" for a, b in places)
    assert clean.text == re.sub(r"token=\w+", "[SECRET]", text)


def test_shuffle_files_go_as_soon_as_a_step_is_stored(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        found = disk.getAllFiles()
        return {name for k in range(found.size()) if (name := found.apply(k).getName()).startswith("shuffle_")}

    before = files()
    step = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    assert not files() - before
    assert step.count() == 10
    assert spark.conf.get(CLEANUP_SETTING) == "false"
