"""Maps that grow by new exports, post-processing of fractional runs, and the percentile search."""

import os

import numpy as np
import pytest
from trackdensity.plans import jobs, traffic
from trackdensity.plans.tracks import mercator_tracks, raw_tracks, validate_tracks
from trackdensity.session import work_folder
from trackdensity.sources.tables import read_table, table_path


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def runs(spark, sf0001):
    """A count run, a coverage run and a density run of one region."""
    kinds = {"counts": {"category": "VesselGroup"}, "coverage": {"category": None}, "density": {"category": None, "density": True, "line_width": 0.5}}
    folders = {name: work_folder(spark, f"test-{name}") for name in kinds}
    for run_id, (name, options) in enumerate(kinds.items()):
        jobs.render(spark, table_path(sf0001, "mercator_tracks"), folders[name], zoom=5, bbox=(-80.0, 25.0, -60.0, 45.0), tile_size=256,
                    run_id=run_id, **options)
    return list(folders.values())


def test_cleaning_and_checking_can_be_repeated(spark, sf0001):
    for job in (traffic.clean_tracks, validate_tracks):
        folder = work_folder(spark, "test-repeat")
        assert same(job(spark, sf0001, folder), job(spark, sf0001, folder))
