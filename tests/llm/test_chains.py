from itertools import pairwise, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelearn.llm.chains import PackedSequences


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=4), st.integers(0, 1000))
def test_forward_backward_matches_brute_force_sum_over_paths(lengths, seed):
    rng = np.random.default_rng(seed)
    start, transition, emission = (
        rng.random(shape) for shape in (3, (3, 3), (sum(lengths), 3))
    )
    totals = []
    expected_states = np.zeros_like(emission)
    expected_transitions = np.zeros((3, 3))
    for offset, length in zip(np.cumsum([0, *lengths]), lengths):
        positions = np.arange(offset, offset + length)
        weights = {
            path: start[path[0]]
            * emission[positions, path].prod()
            * np.prod([transition[pair] for pair in pairwise(path)])
            for path in product(range(3), repeat=length)
            if path
        }
        totals.append(sum(weights.values()) or 1)
        for path, weight in weights.items():
            expected_states[positions, path] += weight / totals[-1]
            for pair in pairwise(path):
                expected_transitions[pair] += weight / totals[-1]

    sequences = PackedSequences(np.array(lengths))
    weights = start, transition, emission[sequences.source]
    posterior = sequences.posterior(*weights)
    assert np.allclose(sequences.log_totals(*weights), np.log(totals))
    assert np.allclose(posterior.states, expected_states[sequences.source])
    assert np.allclose(posterior.transitions, expected_transitions)
    assert np.isclose(posterior.log_total, np.log(totals).sum())
