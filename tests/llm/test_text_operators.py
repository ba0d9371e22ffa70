"""Operators on single texts: hashing, rules, classifiers."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import quality, rules, toxicity
from starloom.llm.hashing import hash_words
from starloom.llm.labelled import labelled_sample, ranking_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\t ", "one", "a b a b a b a b a b a b", "Straße  über\u00a0x\n\nStraße  über\u00a0x", "w " * 3000]


def test_word_hashes_tell_words_apart_and_nothing_else():
    texts = [*TEXTS, "x" * 3_000_000 + " ONE", "oneone", "one"]
    words = hash_words(pa.array(texts, pa.string()), fold_case=True)
    seen = {}
    for text, i, j in zip(texts, words.offsets, words.offsets[1:]):
        expected = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        assert len(expected) == j - i
        for word, value in zip(expected, words.hashes[i:j].tolist()):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_rule_measures_equal_a_direct_count(spark):
    texts = [*TEXTS, "a b c d e f a b c d e", "x\n#$ &\nx\n \nx", "p q r s t " * 3 + "z"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "n_words")
    found = rules.apply_rules(rows.selectExpr("n_words as id", "text", "1 as n_words")).orderBy("id").collect()
    for row, text in zip(found, texts, strict=True):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def _texts(spark, make, n=300):
    """Invented texts: ``make`` turns a random generator and a label into words."""
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(make(rng, i % 2)), i % 2) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_quality_model_ranks_held_out_texts(spark):
    vocabulary = [f"{a}{b}" for a in ("ber", "kal", "tom", "sir", "nov") for b in ("an", "el", "is", "or")]

    def make(rng, good):
        words = rng.choice(vocabulary, rng.integers(20, 60)).tolist()
        return words if good else [w + "%%" for w in words]

    rows = _texts(spark, make)
    labels = rows.selectExpr("doc_id", "label as quality")
    sample = labelled_sample(rows, labels, "quality", folds=5, held_out=0, per_class=100)
    model = quality.fit_quality(sample)
    scored = quality.score_quality(rows.selectExpr("doc_id", "text", "label", "0 as score"), model).toPandas()
    assert ranking_quality(scored.label.to_numpy(), scored.score.to_numpy()) > 0.98
    odd = quality.score_texts(pa.array([None, "", " "], pa.string()), model)
    assert np.isfinite(odd).all() and len(set(odd)) == 1


@pytest.mark.parametrize("group", ["women", "frauen", "femmes", "mujeres"])
def test_toxicity_model_ignores_group_names(spark, group):
    """Made-up sentences in which one group is named mostly in abusive texts."""

    def make(rng, toxic):
        words = rng.choice([f"word{i}" for i in range(40)], 15).tolist()
        named = rng.random() < (0.8 if toxic else 0.1)
        return words + (["idiot"] if toxic and rng.random() < 0.9 else []) + ([group] if named else [])

    rows = _texts(spark, make, 600).withColumnRenamed("label", "toxic")
    sample = labelled_sample(rows, rows.select("doc_id", "toxic"), "toxic", 3, 1, 400)
    texts = pa.array(["word1 word2", f"word1 word2 {group}", "word1 word2 idiot"])
    plain = toxicity.score_texts(texts, toxicity.fit_toxicity(sample, counterfactual=0.0))
    fair = toxicity.score_texts(texts, toxicity.fit_toxicity(sample, counterfactual=20.0))
    assert fair[1] - fair[0] < 0.5 * (plain[1] - plain[0])
    assert fair[2] > 0.7 > fair[1]


@pytest.mark.parametrize("module, fit", [(quality, "fit_quality"), (toxicity, "fit_toxicity")])
def test_models_without_examples_score_every_text_alike(spark, module, fit):
    none = spark.createDataFrame([], "text string, label int, weight double")
    scores = module.score_texts(pa.array(["a", None, "b c"], pa.string()), getattr(module, fit)(none))
    assert len(set(scores.tolist())) == 1
