"""The small in-task helpers, on generated inputs."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose

from tests import brute_force
from tiercast.features.selection import highest, variance_inflation_factors
from tiercast.functions.geometry import Boxes
from tiercast.functions.polynomials import all_terms, exponent_digits
from tiercast.operators.moments import Moments

fast_settings = settings(
    deadline=None, max_examples=60, database=None, derandomize=True
)
coarse_points = arrays(
    float,
    st.tuples(st.integers(2, 60), st.just(3)),
    elements=st.integers(-4, 4).map(float),
)


@fast_settings
@given(coarse_points, st.integers(0, 5))
def test_a_ball_reaches_every_box_that_holds_a_point_inside_it(points, radius):
    boxes = Boxes(points, 4)
    meets = np.zeros((len(points), len(points)), bool)
    members = dict(boxes.homes(points))
    for box, visitors in [
        *members.items(),
        *boxes.within_reach(points, np.full(len(points), radius**2)),
    ]:
        assert not meets[np.ix_(visitors, members[box])].any()
        meets[np.ix_(visitors, members[box])] = True
    assert meets[brute_force.distances(points, points) <= radius].all()
    assert all(
        len(inside) <= 4 or not np.ptp(points[inside], axis=0).any()
        for inside in members.values()
    )


@fast_settings
@given(coarse_points)
def test_moments_of_two_parts_add_up_far_from_the_origin(points):
    shifted = points + 1e7
    merged = Moments.of(shifted[:1]) + Moments.of(shifted[1:])
    assert_allclose(merged.scatter, np.cov(points.T, ddof=0) * len(points), atol=1e-5)
    assert (merged.varies == (np.ptp(points, axis=0) > 0)).all()


def test_terms_are_ordered_by_degree_then_by_exponents_descending():
    assert [len(all_terms(7, degree)) for degree in (1, 2, 3)] == [7, 35, 119]
    assert [exponent_digits(term, 2) for term in all_terms(2, 2)] == [
        "10",
        "01",
        "20",
        "11",
        "02",
    ]


def test_only_the_columns_of_an_exact_dependency_have_infinite_inflation():
    a, b, c = np.random.default_rng(0).normal(size=(3, 200))
    factors = variance_inflation_factors(np.corrcoef([a, b, a + b, c]))
    assert np.isinf(factors[:3]).all() and 1 <= factors[3] < 1.1


def test_near_ties_go_to_the_earlier_score():
    assert highest(np.array([0.2, 0.5, 0.5 + 1e-12, 0.9]), 2, absolute=1e-9) == [1, 3]
