"""Tests against hand-computed or published results that are independent of the jobs and their SQL."""

import math

import numpy as np
import pandas as pd
import pytest
from quern.plans import fever, posts, wine
from tests.support import to_indexed_pandas

# Lower triangle of the town columns' correlation matrix, from a training split of the Boston housing data.
TOWN_CORRELATIONS = """
    -.514
    -.014  .041
    -.501  .764  .036
     .284 -.367  .148 -.271
    -.547  .617  .062  .724 -.202
     .656 -.688 -.081 -.768  .158 -.735
    -.298  .612  .017  .633 -.225  .431 -.495
    -.294  .722 -.023  .687 -.311  .478 -.526  .919
    -.353  .353 -.089  .187 -.374  .262 -.218  .438  .441
    -.390  .591 -.112  .570 -.651  .568 -.461  .496  .548  .401
     .320 -.432  .284 -.394  .726 -.338  .196 -.357 -.443 -.510 -.743
"""


def test_naive_bayes_scores_and_attributions_match_hand_computed_values(
    spark, tmp_path
):
    post_data = {
        "rewire_id": list("abcde"),
        "text": ["bad", "good", "good", "bad bad", "unseen"],
        "label_sexist": ["sexist", "not sexist", "not sexist", None, None],
        "split": ["train", "train", "dev", "test", "test"],
    }
    pd.DataFrame(post_data).to_parquet(tmp_path / "posts.parquet")
    pd.DataFrame({"kind": ["lemma"], "form": ["geese"], "lemma": ["goose"]}).to_parquet(
        tmp_path / "lexicon.parquet"
    )
    # All term weights are 1, so P("bad" | sexist) = 2/3 and P("bad" | not sexist) = 1/4. The prior P(sexist) is 1/3.
    scores = to_indexed_pandas(
        posts.naive_bayes_scores(spark, str(tmp_path)), "rewire_id"
    )
    assert scores.to_numpy().tolist() == [
        [pytest.approx(4 / 7), True, True],
        [pytest.approx(1 / 3), False, True],
    ]
    (row,) = posts.token_attributions(spark, str(tmp_path)).collect()
    assert tuple(row) == pytest.approx(
        ("d", "bad", 1, math.log(8 / 3), math.log(8 / 3) * (1 - 1 / 3))
    )


def test_band_report_and_operating_points_match_hand_computed_values(spark, tmp_path):
    scans = {
        "aveoralm": [36.5, 36.5, 37.0, 37.5, 38.0],
        "aveoralf": [36.5, 37.0, 37.2, 37.5, 37.9],
        "t_max1": [35.0, 36.0, 37.0, 36.0, 38.0],
    }
    pd.DataFrame(scans).to_parquet(tmp_path / "thermal_scans.parquet")
    # The actual bands are 2, 2, 2, 3, 3 and the predicted bands are 2, 2, 3, 3, 3. Expected chance agreement is 12/25.
    report = to_indexed_pandas(fever.band_report(spark, str(tmp_path)), "band")
    overall_metrics = [0.8, (0.8 - 0.48) / (1 - 0.48)]
    assert report.loc["2"].tolist() == pytest.approx(
        [3, 1, 2 / 3, 0.8, 1, 5 / 6, *overall_metrics]
    )
    assert report.loc["3"].tolist() == pytest.approx(
        [2, 2 / 3, 1, 0.8, 2 / 3, 5 / 6, *overall_metrics]
    )
    assert report.loc["weighted"].tolist() == pytest.approx(
        [5, 13 / 15, 0.8, 0.8, 13 / 15, 5 / 6, *overall_metrics]
    )
    # The two positive (fever) cases score 38 and 36; the negative cases score 37, 36 and 35.
    points = to_indexed_pandas(
        fever.operating_points(spark, str(tmp_path)), "reading", "goal"
    )
    assert np.allclose(points.loc["t_max1"], [[38, 1, 0.5, 0], [36, 0.5, 1, 2 / 3]])
    assert len(points) == 24 and len(points.dropna(how="all")) == 2


def test_box_summary_matches_hand_computed_values(spark, tmp_path):
    pd.DataFrame({"color": "red", "ph": [1.0, 2, 3, 4, 5, 9]}).to_parquet(
        tmp_path / "wine_samples.parquet"
    )
    # Q1 is 2.25 and Q3 is 4.75, so the upper fence (Q3 + 1.5 * IQR) is 8.5.
    assert wine.box_summary(spark, str(tmp_path)).collect() == [
        ("red", "ph", 6, 2.25, 3.5, 4.75, 1, 5, 1)
    ]
