"""The toxicity machine learns terms that are harmless alone and toxic together."""

from __future__ import annotations

import numpy as np
import pytest

from feedgate.llm.toxicity import FactorizationMachine, telling_pairs

BUCKETS, INSULT, HARSH, GROUP = 1 << 18, 5001, 5002, 5003


def _examples(n_together: int, seed: int) -> tuple[list[np.ndarray], np.ndarray]:
    """12,000 made-up texts of 30 terms; a tenth hold an insult, ``n_together`` a harsh word and a group."""
    r = np.random.default_rng(seed)
    texts = [set(r.integers(0, 3000, 30).tolist()) for _ in range(12_000)]
    y = np.zeros(len(texts))
    for i, t in enumerate(texts):
        if i < n_together:
            t |= {HARSH, GROUP}
        elif i < 200:
            t.add(HARSH)
        elif i < 800:
            t.add(GROUP)
        elif i < 2000:
            t.add(INSULT)
        y[i] = i < n_together or 800 <= i < 2000
    return [np.array(sorted(t), np.int32) for t in texts], y


@pytest.mark.parametrize("n_together, seed", [(20, 1), (20, 2), (100, 3)])
def test_terms_toxic_only_together(n_together, seed):
    terms, y = _examples(n_together, seed)
    machine = FactorizationMachine(BUCKETS).fit(terms, y)

    def score(*own):
        return machine.predict(np.zeros(len(own), int), np.array(own), 1)[0]

    assert score(7, HARSH, GROUP) >= 0.7 and score(7, INSULT) >= 0.7
    assert max(score(7), score(7, HARSH), score(7, GROUP)) < 0.7


def test_no_pairs_among_random_labels():
    terms, _ = _examples(0, 4)
    y = (np.random.default_rng(5).random(len(terms)) < 0.1).astype(float)
    assert telling_pairs(terms, y, np.full(len(y), y.mean()), BUCKETS) == []
