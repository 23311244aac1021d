import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from homeband.models.forest import ForestSetting
from homeband.models.price_model import PriceModel
from homeband.operators.sampling import is_in_latest_fraction
from tests.comparing import collect_by_key
from tests.samples import LOW, TOP, listing, revision, table, write_table

BASELINE_LISTINGS = [
    listing(uid, price_range=LOW, lot_size_sq_ft=1000.0) for uid in range(10)
]
VILLA_ATTRIBUTES = {
    "price_range": TOP,
    "lot_size_sq_ft": 9000.0,
    "num_of_bathrooms": 6.0,
    "year_built": 2020,
    "city": "newport",
}
VILLA_REVISIONS = [
    revision(uid, uid, uid, **VILLA_ATTRIBUTES) for uid in range(100, 120)
]


@pytest.fixture(scope="module")
def cheap_model(spark):
    """Return a model trained only on the lowest price band."""
    return PriceModel.fit_listings(
        table(spark, "listings", BASELINE_LISTINGS), ForestSetting(trees=9, max_depth=2)
    )


@pytest.fixture
def model(spark, cheap_model, tmp_path):
    cheap_model.save(spark, str(tmp_path / "model"))
    return tmp_path / "model"


@pytest.mark.parametrize("share", [Fraction(1, 5), Fraction(1, 2), Fraction(1)])
def test_latest_fraction_matches_full_sort_across_dst_transition(spark, setting, share):
    setting("spark.sql.session.timeZone", "America/New_York")
    rows = [
        revision(
            2**62 + uid * 37 % 101, 145 + uid % 7 / 2, uid, has_spa=uid % 3 > 0 or None
        )
        for uid in range(101)
    ]
    eligible = sorted(
        (row["sent_at"], row["feed_id"], row["uid"]) for row in rows if row["has_spa"]
    )
    latest_uids = {uid for *_, uid in eligible[-math.ceil(share * len(eligible)) :]}
    feed_df = table(spark, "listing_feed", rows)

    flagged_df = feed_df.select(
        "uid", is_in_latest_fraction(feed_df, F.col("has_spa"), share).alias("marked")
    )

    assert collect_by_key(flagged_df, "uid", "marked") == {
        uid: uid in latest_uids for uid in range(101)
    }
