"""Hot spot scores of a few cells, worked out by hand."""

from __future__ import annotations

import pytest

from blotter.plans.hotspots import hotspot_scores


def test_scores_of_a_small_map(spark):
    # FELONY: counts 1, 4 side by side and 1 far off; mean 2, standard deviation sqrt(2).
    cells = [("FELONY", 0, 0, 1), ("FELONY", 1, 0, 4), ("FELONY", 9, 9, 1),
             ("VIOLATION", 0, 0, 7), ("MISDEMEANOR", 0, 0, 2), ("MISDEMEANOR", 5, 5, 2)]
    got = {(r.level, r.cell_x): r.z for r in
           hotspot_scores(spark.createDataFrame(cells, "level string, cell_x bigint, cell_y bigint, n bigint")).collect()}
    assert got[("FELONY", 0)] == got[("FELONY", 1)] == pytest.approx((5 - 4) / 2 ** 0.5)
    assert got[("FELONY", 9)] == pytest.approx((1 - 2) / 2 ** 0.5)
    assert got[("VIOLATION", 0)] is None and got[("MISDEMEANOR", 5)] is None and len(got) == 6
