"""The quality score: rules follow their trees exactly, and held-out documents are told apart."""

import math
import os

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from shoplens.llm import quality, queries

# Made-up texts: none, empty, one word repeated, signs, digits, capitals and a very long one.
TEXTS = [None, "", " \n ", "word word word word", "One two.\nOne two.", "ABC!! DEF!! 12", "a | b $ c", "long text " * 50_000]


def test_statistics_of_odd_texts(spark):
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_chars string")
    found = [r.asDict() for r in quality.with_statistics(rows).orderBy("doc_id").collect()]
    assert all(math.isfinite(v) for r in found for k, v in r.items() if k.startswith(quality.PREFIX))
    by_name = [[r[quality.PREFIX + name] for name in quality.STATISTICS] for r in found]
    assert by_name[0] == by_name[1] == [0.0] * len(quality.STATISTICS)
    #                   words          length  distinct repeats capitals digits odd   !    .?   lines
    assert by_name[3] == pytest.approx([math.log2(5), 19 / 4, 1 / 4, 3 / 4, 0, 0, 0, 0, 0, 1])
    assert by_name[4] == pytest.approx([math.log2(5), 17 / 4, 2 / 4, 0, 2 / 17, 0, 0, 0, 2 / 4, 1 / 2])
    assert by_name[5] == pytest.approx([math.log2(4), 14 / 3, 1, 0, 6 / 14, 2 / 14, 0, 4 / 3, 0, 1])
    assert by_name[6] == pytest.approx([math.log2(6), 9 / 5, 1, 0, 0, 0, 2 / 9, 0, 0, 1])


def test_rules_are_the_paths_of_their_tree(spark):
    names = quality.STATISTICS[:3]
    cells = [(float(a), float(b), float(c), float((a * b + c) % 3 == 0)) for a in range(6) for b in range(6) for c in range(4)]
    rows = spark.createDataFrame(cells, [*[quality.PREFIX + n for n in names], "label"])
    ready = VectorAssembler(inputCols=rows.columns[:3], outputCol="x").transform(rows)
    forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=1, maxDepth=4, seed=3).fit(ready)
    text = forest.toDebugString
    rules = quality.tree_rules(text, names)

    def walk(lines, place, path, found):
        """Reads the printed tree node by node, as a check that doesn't rely on indentation."""
        if lines[place].startswith("Predict"):
            return place + 1
        for sign in ("<=", ">"):
            _, _, feature, _, value = lines[place].strip(")").split(" ")
            step = (*path, (int(feature), sign, float(value)))
            found.append(step)
            place = walk(lines, place + 1, step, found)
        return place

    paths = []
    walk([line.strip() for line in text.splitlines() if "feature" in line or "Predict" in line], 0, (), paths)
    expected = {tuple(all(x[f] <= v if sign == "<=" else x[f] > v for f, sign, v in path) for x in cells) for path in paths}
    held = rows.select(*[F.expr(str(rule)).alias(str(i)) for i, rule in enumerate(rules)]).collect()
    assert len(paths) > 10 and {tuple(column) for column in zip(*held)} == expected


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = queries.document_quality(spark, folder)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "left").collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    unseen = [r for r in rows if r["held_out"] and r["quality"] is not None]
    assert len(unseen) > 50 and sum(r["predicted"] == r["quality"] for r in unseen) >= 0.97 * len(unseen)


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1, 1, 1], 0.8), ([0, 0, 0], 0.2)])
def test_labels_of_one_kind_or_none(spark, labels, score):
    docs = spark.createDataFrame([(i, f"text {i}", 1) for i in range(3)], "doc_id long, text string, score int")
    known = spark.createDataFrame([(i, q) for i, q in enumerate(labels)], "doc_id long, quality int")
    found = quality.score_quality(docs.drop("score"), quality.fit_quality(docs, known)).select("score").collect()
    assert [r["score"] for r in found] == pytest.approx([score] * 3)
    assert quality.score_quality(docs.where(F.lit(False)), quality.fit_quality(docs, known)).collect() == []
