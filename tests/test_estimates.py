"""Check results with no exact SQL equivalent against exact values, brute force or their defining properties."""

from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.queries import predictions, warehouse
from tests.compare import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_weekly_curves(data_dir: str) -> dict[tuple, np.ndarray]:
    _, rows = run_sql(
        "SELECT country_region, province_state, date_trunc('week', obs_date), greatest(sum(new_confirmed), 0)"
        " FROM location_daily GROUP BY ALL",
        data_dir,
    )
    weeks = sorted({week for _, _, week, _ in rows})
    curves = defaultdict(lambda: np.zeros(len(weeks)))
    for country, province, week, cases in rows:
        if cases:
            curves[country, province][weeks.index(week)] = cases
    return dict(curves)


def test_similar_curves_approximate_brute_force_across_multiple_blocks(
    spark, large_dir
):
    curves = load_weekly_curves(large_dir)
    index_by_key = {key: index for index, key in enumerate(curves)}
    unit_vectors = np.array(
        [curve / np.linalg.norm(curve) for curve in curves.values()]
    )
    exact_similarities = np.sort(
        unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors)), axis=1
    )
    rows = predictions.similar_curves(spark, large_dir).collect()
    assert len(rows) == 5 * len(curves) > 5 * 2048
    assert (
        np.mean(
            [
                exact_similarities[index_by_key[row[:2]], -row.rank_no] - row.similarity
                <= 0.02
                for row in rows
            ]
        )
        >= 0.97
    )
