"""Command-line runner: ``python -m blockweave JOB DATA_DIR OUT_DIR``.

Runs one job over the tables in DATA_DIR and writes its result as parquet to
OUT_DIR.  Jobs write their own intermediate tables under
``spark.checkpoint.dir``; set it to a shared folder on a cluster.  With
``--state DIR`` a fit, stream or upsert keeps its state in DIR and continues there
when it is started again.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

# Jobs by name: module and function, all taking (spark, data_dir).
JOBS = {
    "observations_clean_load": "blockweave.sources.observations",
    "observations_upsert": "blockweave.sources.upsert",
    "wave_csv_parse": "blockweave.sources.wave_csv",
    "csv_file_audit": "blockweave.sources.wave_csv",
    "labelled_lines_parse": "blockweave.sources.labelled",
    "labelled_json_export": "blockweave.sources.labelled",
    "assign_rows": "blockweave.plans.model_queries",
    "block_stats": "blockweave.plans.model_queries",
    "reorganize": "blockweave.plans.model_queries",
    "apply_saved_model_reorganize": "blockweave.plans.model_queries",
    "fit_double_kmeans_from_start": "blockweave.plans.fit_queries",
    "fit_topological_from_start": "blockweave.plans.fit_queries",
    "fit_topological_as_coded_from_start": "blockweave.plans.fit_queries",
    "training_resume_after_stop": "blockweave.plans.fit_queries",
    "multi_start_best_fit": "blockweave.plans.fit_queries",
    "assign_nearest": "blockweave.plans.codebook_queries",
    "fit_until_converged": "blockweave.plans.codebook_queries",
    "wave_codebook_map_fit": "blockweave.plans.codebook_queries",
    "complete_missing_values": "blockweave.plans.completion",
    "weekly_retraining_backtest": "blockweave.plans.backtest",
    "customer_brand_coclusters": "blockweave.plans.segments",
    "training_set_text_exchange": "blockweave.sources.files",
    "channel_stats": "blockweave.plans.profile_queries",
    "instrument_quality_report": "blockweave.plans.profile_queries",
    "wave_csv_reorganize_from_start": "blockweave.plans.jobs",
    "wave_csv_coclust_job": "blockweave.plans.jobs",
    "cell_stream_assemble_rows": "blockweave.streaming.cells",
    "cell_stream_assign_model": "blockweave.streaming.scoring",
    "observation_stream_assign": "blockweave.streaming.scoring",
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="blockweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--state", help="folder where the job keeps its state; started again with it, the job continues")
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"blockweave-{args.job}").getOrCreate()
    job = getattr(importlib.import_module(JOBS[args.job]), args.job)
    state = {}
    if args.state:
        names = [p for p in inspect.signature(job).parameters if p in ("run_dir", "state_dir")]
        if not names:
            parser.error(f"{args.job} keeps no state")
        state[names[0]] = args.state
    job(spark, args.data_dir, **state).write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()
