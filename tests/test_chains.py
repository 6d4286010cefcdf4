"""End-to-end tests from raw pages to features, using small synthetic crawls."""

import json
from datetime import datetime
from matchframe.plans.scoring.monitoring import feature_drift
from tests.helpers import append_rows, collect_sorted_tuples


def make_page(fetch_id, *records, page_number=0):
    body = json.dumps({"data": records})
    return {
        "fetch_id": fetch_id,
        "crawl_id": 1,
        "page": page_number,
        "fetched_at": datetime(2025, 9, 1),
        "body": body,
    }


def game(game_id, date, home_score):
    teams = {
        "home_team": {"id": 1, "full_name": 'Elm,\n"Owls"'},
        "visitor_team": {"id": 2},
    }
    return {
        "id": game_id,
        "date": date,
        "home_team_score": home_score,
        "visitor_team_score": 90,
        **teams,
    }


def test_feature_drift_is_max_distance_between_distributions(spark, tmp_path):
    append_rows(tmp_path, "box_scores", [{"pts": 1, "ast": 3, "reb": 0.0}, {"pts": 2}])
    append_rows(
        tmp_path,
        "stat_pages",
        [make_page(1, *[{"pts": 2, "reb": -0.0}, {"pts": 3}] * 2)],
    )
    drift = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(feature_drift(spark, str(tmp_path)))
    }
    assert drift["pts"] == (2, 0, 1.5, 4, 0, 2.5, 0.5) and drift["ast"] == (
        1,
        1,
        3,
        0,
        4,
        None,
        None,
    )
    assert drift["reb"][-1] == 0 and len(drift) == 19
