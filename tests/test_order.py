"""Results that are read from the top come in their stated order."""

import os

import pytest

from ratingscope.plans import jobs

#: The columns that each result is sorted by; a minus sign means highest first.
ORDERS = {
    jobs.class_medians: ["-median_combined_mpg", "class"],
    jobs.class_year_medians: ["class", "year"],
    jobs.drivetrain_medians: ["median_combined_mpg", "drv"],
    jobs.manufacturer_medians: ["-median_combined_mpg", "manufacturer"],
    jobs.year_balance: ["year"],
    jobs.class_ranking: ["efficiency_rank", "class"],
    jobs.manufacturer_ranking: ["efficiency_rank", "manufacturer"],
    jobs.dense_rank_groups: ["efficiency_rank", "class"],
    jobs.rank_groups: ["efficiency_rank", "manufacturer"],
    jobs.ordered_groups: ["-median_combined_mpg", "manufacturer", "model", "year"],
    jobs.segment_intensity: ["avg_gal_per_100mi", "displacement_segment"],
}


def place(row, columns):
    """A row's sort key; missing values come first."""
    values = [-row[c[1:]] if c.startswith("-") else row[c] for c in columns]
    return [(v is not None, v) for v in values]


@pytest.mark.parametrize("job", ORDERS, ids=lambda job: job.__name__)
def test_rows_come_in_order(spark, data_root, job):
    places = [place(row, ORDERS[job]) for row in job(spark, os.path.join(data_root, "odd")).collect()]
    assert len(places) > 1
    assert places == sorted(places)
