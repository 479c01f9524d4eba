"""Language models against a plain Kneser-Ney model, and predictions of texts alone and among others."""

import math
import random
from collections import Counter, defaultdict

import numpy as np

from pathpulse.llm import language_id


def test_predictions_do_not_depend_on_other_rows(spark, sf001):
    models = language_id.train(spark.read.parquet(f"{sf001}/documents.parquet"))
    rand = random.Random(1)
    texts = [rand.choice(["der", "the", "les", "que", "ing", "ünd", "", None, "1", "a"]) for _ in range(300)]
    together = models.entropies(texts)[0]
    alone = np.concatenate([models.entropies([t])[0] for t in texts])
    np.testing.assert_allclose(together, alone, atol=1e-6)


def test_equals_plain_kneser_ney(spark):
    order, discount = language_id.ORDER, language_id.DISCOUNT
    texts = {"a": ["abra kadabra", "a bar", "cab"], "b": ["bbb cc b", "ccb"]}
    rows = [(t, lang) for lang, part in texts.items() for t in part]
    models = language_id.train(spark.createDataFrame(rows, "text string, lang string"))

    def padded(text):
        return " " * (order - 1) + " " + text

    letters = {c for part in texts.values() for t in part for c in padded(t)}
    for k, lang in enumerate(models.languages):
        counts = {order: Counter(padded(t)[i - order + 1:i + 1] for t in texts[lang] for i in range(order - 1, len(padded(t))))}
        for n in range(order - 1, 0, -1):
            counts[n] = Counter(gram[1:] for gram in counts[n + 1])
        totals = {n: defaultdict(lambda: [0, 0]) for n in counts}
        for n in counts:
            for gram, c in counts[n].items():
                totals[n][gram[:-1]][0] += c
                totals[n][gram[:-1]][1] += 1

        def chance(gram):
            if not gram:
                return 1 / (len(letters) + 1)
            total, kinds = totals[len(gram)].get(gram[:-1], (0, 0))
            if not total:
                return chance(gram[1:])
            return max(counts[len(gram)][gram] - discount, 0) / total + discount * kinds / total * chance(gram[1:])

        for text in ("abra", "cc bar", "b"):
            expected = -np.mean([math.log(chance(padded(text)[i - order + 1:i + 1])) for i in range(order - 1, len(padded(text)))])
            assert abs(models.entropies([text])[0][0, k] - expected) < 1e-4
