"""The trained models against plain versions of the same sums, on made-up texts and votes."""

from __future__ import annotations

import numpy as np
import pytest

from carryover.llm import language_profiles, toxicity, weak_quality


def test_language_cosines_match_whole_vectors():
    letters = language_profiles.letter_vectors()
    size = language_profiles.LETTERS

    def vector(text: str) -> np.ndarray:
        total = np.zeros(language_profiles.DIMENSIONS)
        for run in language_profiles.runs(text).tolist():
            first, second, third = run // size ** 2, run // size % size, run % size
            total += np.roll(letters[first], 2) * np.roll(letters[second], 1) * letters[third]
        return total

    known = {"a": "the ship sails over the sea to the other shore", "b": "das Schiff segelt weit über das große Meer",
             "c": "le bateau vogue sur la mer vers une autre rive"}
    counts = np.stack([np.bincount(language_profiles.runs(text), minlength=size ** 3) for text in known.values()])
    table = language_profiles.cosine_table(counts)
    prototypes = {lang: vector(text) for lang, text in known.items()}
    for text in ("the other sea", "das Meer segelt", "une mer", "vers le bateau the", "Über", "x"):
        own = vector(text)
        cosines = {lang: own @ p / np.linalg.norm(own) / np.linalg.norm(p) for lang, p in prototypes.items()}
        lang, score = language_profiles.identify(text, list(known), table)
        assert lang == max(cosines, key=cosines.get)
        assert score == pytest.approx(max(0, cosines[lang]), abs=0.05)


def test_toxicity_features_are_the_ngrams_and_weigh_as_their_ratios():
    polite = [f"thank you for the kind letter number {i}" for i in range(40)]
    rude = [f"you rotten fool burn the letter number {i}" for i in range(40)]

    def ngrams(text: str) -> list[str]:
        line = f" {text} "
        return [line[i:i + n] for n in toxicity.SIZES for i in range(len(line) - n + 1)]

    buckets: dict[str, int] = {}
    for text in polite + rude:
        found = toxicity.features(text.encode()).tolist()
        assert len(found) == len(ngrams(text))
        for ngram, bucket in zip(ngrams(text), found):
            assert buckets.setdefault(ngram, bucket) == bucket
    model = toxicity.fit([t.encode() for t in polite + rude], np.repeat([0, 1], 40))
    for ngram, bucket in buckets.items():
        if list(buckets.values()).count(bucket) > 1:
            continue
        in_polite, in_rude = (sum(ngram in ngrams(t) for t in texts) for texts in (polite, rude))
        if in_polite + in_rude < toxicity.MIN_DOCUMENTS:
            assert model.weights[bucket] == 0
        elif not in_polite or not in_rude:
            assert (model.weights[bucket] > 0) == (in_rude > 0)
    for text in (polite[3], rude[3], "a rotten letter", ""):
        total = model.intercept + sum(float(model.weights[b]) for b in {buckets[g] for g in ngrams(text) if g in buckets})
        assert toxicity.score(text.encode(), model) == pytest.approx(1 / (1 + np.exp(-total)), abs=1e-3)


def test_label_model_reaches_the_likelihood_of_the_true_accuracies():
    rng = np.random.default_rng(2)
    n, labellers, prior = 40_000, len(weak_quality.LIMITS), 0.7
    good = rng.random(n) < prior
    # Chances of the three votes for a good and for a bad text; every labeller has its own.
    right, silent = np.linspace(0.6, 0.9, labellers), np.linspace(0.05, 0.3, labellers)
    chances = np.zeros((2, labellers, 3))
    for of_class, vote, other in ((1, weak_quality.GOOD, weak_quality.BAD), (0, weak_quality.BAD, weak_quality.GOOD)):
        chances[of_class, :, weak_quality.SILENT] = silent
        chances[of_class, :, vote] = right * (1 - silent)
        chances[of_class, :, other] = (1 - right) * (1 - silent)
    drawn = rng.random((n, labellers, 1))
    votes = (drawn > chances[good.astype(int)].cumsum(axis=2)).sum(axis=2)
    codes, where, counts = np.unique(votes @ 3 ** np.arange(labellers)[::-1], return_inverse=True, return_counts=True)
    found = weak_quality.posteriors(codes, counts.astype(float))
    table = weak_quality.unpack(codes)

    def joint(share: float, by_class: np.ndarray) -> np.ndarray:
        """The chance of each vote pattern together with a bad and with a good text."""
        of_votes = np.stack([np.prod([by_class[c, k][table[:, k]] for k in range(labellers)], axis=0) for c in (0, 1)])
        return of_votes * np.array([[1 - share], [share]])

    weight = np.stack([(1 - found) * counts, found * counts])
    fitted = np.array([[[weight[c][table[:, k] == v].sum() for v in range(3)] for k in range(labellers)] for c in (0, 1)])
    fitted /= fitted.sum(axis=2, keepdims=True)
    true = joint(prior, chances)
    reached = joint(weight[1].sum() / n, fitted)
    assert counts @ np.log(reached.sum(axis=0)) >= counts @ np.log(true.sum(axis=0)) - 1
    assert counts @ np.abs(found - true[1] / true.sum(axis=0)) / n < 0.02
    assert np.mean((found[where.ravel()] > 0.5) == good) > 0.9
