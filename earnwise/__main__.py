"""Command line: run one batch job on a folder of survey tables and write its result as Parquet.

    python -m earnwise <job> <folder> <output> [--master local[8]] [--checkpoint-dir DIR]
    python -m earnwise --list

On a cluster, submit it with spark-submit and name a shared checkpoint folder.
"""

from __future__ import annotations

import argparse
import logging
import sys

from earnwise.plans import baseline, batch, diagnostics, ingest, models, presets, reports, scoring
from earnwise.session import build_session

JOBS = {
    "profession_mean_predict": baseline.profession_mean_predict_job,
    "baseline_errors": baseline.baseline_errors_job,
    "drop_repeated_keys": batch.drop_repeated_keys_job,
    "distinct_rows": batch.distinct_rows_job,
    "duplicate_report": batch.duplicate_report_job,
    "group_mean": batch.group_mean_job,
    "target_encode_train": batch.target_encode_train_job,
    "target_encode_apply": batch.target_encode_apply_job,
    "encode_both_tables": batch.encode_both_tables_job,
    "smoothed_target_encode": batch.smoothed_target_encode_job,
    "frequency_encode": batch.frequency_encode_job,
    "conditional_frequency_encode": batch.conditional_frequency_encode_job,
    "correlation_matrix": batch.correlation_matrix_job,
    "column_mode": batch.column_mode_job,
    "column_stats": batch.column_stats_job,
    "column_profile": batch.column_profile_job,
    "approx_column_profile": batch.approx_column_profile_job,
    "approx_label_quantiles": batch.approx_label_quantiles_job,
    "unseen_category_report": batch.unseen_category_report_job,
    "category_drift": batch.category_drift_job,
    "category_spellings": reports.category_spellings_job,
    "encoding_stability": reports.encoding_stability_job,
    "feature_drift_by_month": reports.feature_drift_by_month_job,
    "late_arrival_report": reports.late_arrival_report_job,
    "sentinel_census": batch.sentinel_census_job,
    "clean_log_target": presets.clean_log_target_job,
    "feature_table_log_target": presets.feature_table_log_target_job,
    "clean_holdout": presets.clean_holdout_job,
    "feature_table_holdout": presets.feature_table_holdout_job,
    "csv_header_check": ingest.csv_header_check_job,
    "csv_bad_lines": ingest.csv_bad_lines_job,
    "csv_ingest": ingest.csv_ingest_job,
    "log_target": scoring.log_target_job,
    "batch_score": scoring.batch_score_job,
    "holdout": models.holdout_job,
    "model_compare": models.model_compare_job,
    "depth_grid_search": models.depth_grid_search_job,
    "learning_curve": models.learning_curve_job,
    "csv_to_predictions": ingest.csv_to_predictions_job,
    "error_by_category": diagnostics.error_by_category_job,
    "feature_importance": diagnostics.feature_importance_job,
    "month_ahead_backtest": diagnostics.month_ahead_backtest_job,
    "cross_validate": models.cross_validate_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m earnwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the survey tables as Parquet")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet (must not exist yet)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder, used when the cluster names none")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.folder and args.output) or args.job not in JOBS:
        parser.error("give a known job, a folder and an output (see --list)")
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    JOBS[args.job](spark, args.folder).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
