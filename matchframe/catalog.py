"""Registry of jobs by name, used by the CLI and by schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from matchframe.plans.chains import from_pages
from matchframe.plans.crawls import audits, fields
from matchframe.plans.datasets import samples, training_tables
from matchframe.plans.games import features, records
from matchframe.plans.history import averages, lineups
from matchframe.plans.ingest import feeds, files, landing
from matchframe.plans.lookups import answers
from matchframe.plans.maintenance import exports, refresh, upserts
from matchframe.plans.quality import consistency, profiles, validation
from matchframe.plans.scaling import scalers
from matchframe.plans.scoring import by_name, monitoring, predictions
from matchframe.plans.training import (
    end_to_end,
    forecasts,
    holdout,
    saved,
    tuning,
    upcoming,
    weights,
)
from matchframe.streaming import averages as streamed_averages
from matchframe.streaming import games as streamed_games
from matchframe.streaming import ingest as streamed_ingest
from matchframe.streaming import networks as streamed_networks

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, list[Job]] = {
    "Ingest": [
        landing.load_page_files,
        feeds.build_games,
        feeds.build_roster,
        feeds.ingest_box_scores,
        feeds.resume_box_score_ingest,
        feeds.flatten_all_fields,
        files.csv_scan,
        files.load_stat_files,
        files.infer_csv_types,
        files.normalize_stat_files,
    ],
    "Crawls": [
        audits.first_failed_page,
        audits.pages_to_refetch,
        audits.crawl_audit,
        fields.infer_page_fields,
    ],
    "Quality": [
        validation.validate_box_scores,
        validation.validate_games,
        profiles.coercion_report,
        profiles.approx_stat_quantiles,
        profiles.approx_season_coverage,
        consistency.source_overlap,
        consistency.reconcile_game_scores,
        consistency.label_flip_audit,
        consistency.ambiguous_player_names,
    ],
    "Maintenance": [
        exports.export_games_by_date,
        exports.publish_box_scores,
        upserts.upsert_games,
        upserts.upsert_box_scores,
        upserts.upsert_roster,
        refresh.refresh_prior_averages,
    ],
    "Player history": [
        averages.prior_averages_all_games,
        averages.season_prior_averages,
        averages.game_matrix,
        averages.game_matrix_from_timelines,
        from_pages.pages_to_game_matrix,
        averages.normalized_game_matrix,
        averages.matchup_features,
        averages.upcoming_game_features,
        lineups.game_participants,
        lineups.game_labels,
        lineups.history_before_game,
        lineups.participant_history,
        lineups.box_scores_before_game,
    ],
    "Games": [
        features.game_features,
        from_pages.pages_to_game_features,
        features.leak_free_game_features,
        features.join_home_team,
        features.join_player_games,
        features.running_team_records,
        features.season_calendar_features,
        records.build_team_records,
        records.pregame_team_records,
    ],
    "Lookups": [
        answers.team_games,
        answers.rows_for_game,
        answers.player_by_name,
        answers.prior_averages,
    ],
    "Scaling": [
        scalers.normalize_box_scores,
        scalers.minmax_scale,
        scalers.standardize,
        scalers.column_ranges,
        scalers.feature_moments,
        scalers.scale_new_box_scores,
    ],
    "Datasets": [
        samples.train_test_split,
        samples.assemble_features,
        samples.assign_batches,
        training_tables.prepare_training_set,
        training_tables.forecast_training_rows,
    ],
    "Scoring": [
        predictions.score_rows,
        predictions.mean_squared_error,
        predictions.epoch_loss,
        predictions.player_prediction_errors,
        predictions.predict_player,
        predictions.predict_player_rows,
        by_name.predict_by_name,
        monitoring.feature_importance,
        monitoring.feature_drift,
    ],
    "Training": [
        holdout.player_stat_model,
        holdout.player_stat_model_leak_free,
        holdout.models_per_statistic,
        holdout.player_game_model,
        holdout.team_date_outcome_model,
        saved.train_from_export,
        saved.predict_with_saved_model,
        saved.player_stat_pipeline,
        tuning.tune_regressor,
        weights.train_regressor,
        weights.train_regressor_full_batch,
        forecasts.next_game_points_model,
        forecasts.home_win_classifier,
        forecasts.team_score_model,
        forecasts.predict_upcoming_games,
        upcoming.predict_upcoming_points,
        end_to_end.pages_to_predictions,
    ],
    "Streaming": [
        streamed_ingest.incremental_ingest,
        streamed_ingest.stream_crawl_progress,
        streamed_games.stream_latest_games,
        streamed_games.stream_team_records,
        streamed_averages.stream_player_averages,
        streamed_averages.stream_prior_averages,
        streamed_averages.stream_scaler_statistics,
        streamed_networks.stream_score_pages,
        streamed_networks.stream_train_regressor,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
