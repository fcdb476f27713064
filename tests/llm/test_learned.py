"""Classifiers on small texts made up for the test: held-out accuracy, groups of people, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from innflow.llm.language_id import SuffixAutomaton, identify, language_samples
from innflow.llm.toxicity import features, fit, score_toxicity, train

WORDS = {
    "en": "the house and river with green light over small stone bridge near old mill".split(),
    "de": "das haus und der fluss mit grünem licht über kleiner steinbrücke nahe alter mühle".split(),
    "fr": "la maison et la rivière avec lumière verte sur petit pont de pierre près du moulin".split(),
}


def prose(choose: random.Random, lang: str, n: int) -> str:
    return " ".join(choose.choices(WORDS[lang], k=n))


def test_languages_of_held_out_texts(spark):
    choose = random.Random(1)
    schema = "doc_id long, text string, lang string, score string"
    known = spark.createDataFrame([(i, prose(choose, lang, 60), lang, "s") for i, lang in enumerate([*WORDS] * 10)], schema)
    rows = [(i, prose(choose, lang, 12).title(), lang, None) for i, lang in enumerate([*WORDS] * 20)]
    odd = [(100, None, None, None), (101, "", None, None), (102, "123 — !", None, None), (None, "x" * 200000, None, None)]
    found = {r.doc_id: r for r in identify(spark.createDataFrame(rows + odd, schema), language_samples(known)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows)
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_samples(known.filter("false"))
    assert {r.lang_pred for r in identify(known, nothing).collect()} == {"und"}


def test_languages_with_only_short_or_long_texts_or_many_copies(spark):
    choose = random.Random(2)
    rows = [("en", prose(choose, "en", 5)) for _ in range(40)] + [("de", prose(choose, "de", 2000)) for _ in range(3)]
    copied = "la maison " * 30
    rows += [("fr", copied)] * 300 + [("fr", prose(choose, "fr", 60)) for _ in range(5)]
    samples = language_samples(spark.createDataFrame(rows, "lang string, text string"))
    assert sorted(samples) == ["de", "en", "fr"]
    assert samples["fr"].count(b"la maison la maison la maison la maison") < 10
    assert "rivière".encode() in samples["fr"]


def test_phrases_are_the_fewest_that_fit():
    text, choose = b"abcabdxabc", random.Random(3)
    automaton = SuffixAutomaton(text)
    for _ in range(200):
        word = bytes(choose.choices(b"abcdxz", k=choose.randint(1, 9)))
        at = phrases = 0
        while at < len(word):
            size = max((n for n in range(1, len(word) - at + 1) if word[at : at + n] in text), default=1)
            at, phrases = at + size, phrases + 1
        got = automaton.phrases(np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)]))
        assert got[0] == phrases


def labelled(choose: random.Random, n: int) -> tuple[list[str], np.ndarray]:
    """Texts of which a third insult someone, most of those women."""
    toxic = np.arange(n) % 3 == 0
    return [
        prose(choose, "en", 20) + (f" awful{'' if i % 2 else ','} " + ("women" if i % 4 else "men") if bad else "") + prose(choose, "en", 5)
        for i, bad in enumerate(toxic)
    ], toxic.astype(float)


def test_counterfactuals_lower_the_score_of_neutral_mentions(spark):
    texts, toxic = labelled(random.Random(5), 600)
    texts = [t.replace("men", "men ").replace("women ", "women ") for t in texts]
    mention = spark.createDataFrame([(1, "the women near the old mill")], "doc_id long, text string")
    plain = score_toxicity(mention, fit(texts, toxic, 1 / 3, counterfactual=0.0)).first().score
    fair = score_toxicity(mention, fit(texts, toxic, 1 / 3, counterfactual=20.0)).first().score
    assert fair < plain


def test_toxicity_of_held_out_texts(spark):
    choose = random.Random(6)
    texts, toxic = labelled(choose, 300)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(toxic)] + [(9999, 1), (5, None)], "doc_id long, toxic int")
    model = train(docs, labels)
    more, truth = labelled(choose, 90)
    rows = [(i, t, None) for i, t in enumerate(more)] + [(500, None, None), (501, "", None), (502, "mill " * 50000, None)]
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, docs.schema), model).collect()}
    assert all((got[i] >= 0.7) == bool(y) for i, y in enumerate(truth))
    assert max(got[500], got[501], got[502]) < 0.7
    unlabelled = train(docs, labels.filter("false"))
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, unlabelled).collect())


def test_features_ignore_case_and_punctuation():
    _, a = features(pa.array(["Awful, (clown)!"]))
    _, b = features(pa.array(["awful clown"]))
    assert set(a) == set(b)
