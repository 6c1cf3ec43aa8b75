"""Which DuckDB statement states the result of which query.

The statements live beside the code they describe; this table only names
them, so that tests (and any other check) can run both sides over the same
tables and compare.
"""

from __future__ import annotations

from blockweave.plans import reference_sql as plans_sql
from blockweave.sources import reference_sql as sources_sql
from blockweave.streaming import reference_sql as stream_sql


def oracle_queries() -> dict[str, str]:
    return {
        "row_distances": plans_sql.ROW_DISTANCES_SQL,
        "assign_rows": plans_sql.NEAREST_ROW_CLUSTER_SQL,
        "row_cluster_moments": plans_sql.ROW_CLUSTER_MOMENTS_SQL,
        "block_stats": plans_sql.BLOCK_STATS_SQL,
        "column_costs": plans_sql.COLUMN_COSTS_SQL,
        "assign_columns": plans_sql.BEST_COLUMN_SQL,
        "update_hard": plans_sql.HARD_UPDATE_SQL,
        "update_topological": plans_sql.TOPOLOGICAL_UPDATE_SQL,
        "minimum_slice_one_round": plans_sql.ONE_ROUND_BLOCKS_SQL,
        "order_rows": plans_sql.ORDER_ROWS_SQL,
        "reorganize": plans_sql.REORGANIZE_SQL,
        "cluster_label_contingency": plans_sql.CLUSTER_LABEL_CONTINGENCY_SQL,
        "model_agreement": plans_sql.MODEL_AGREEMENT_SQL,
        "quantization_error_by_instrument": plans_sql.QUANTIZATION_ERROR_SQL,
        "row_cluster_share_by_day": plans_sql.ROW_CLUSTER_SHARE_BY_DAY_SQL,
        "top_outlier_rows": plans_sql.TOP_OUTLIER_ROWS_SQL,
        "cluster_exemplars": plans_sql.CLUSTER_EXEMPLARS_SQL,
        "column_cluster_members": plans_sql.COLUMN_CLUSTER_MEMBERS_SQL,
        "row_cluster_centroids": plans_sql.ROW_CLUSTER_CENTROIDS_SQL,
        "assign_nearest": plans_sql.NEAREST_PROTOTYPE_SQL,
        "codebook_hit_map": plans_sql.CODEBOOK_HIT_MAP_SQL,
        "codebook_drift_by_day": plans_sql.CODEBOOK_DRIFT_BY_DAY_SQL,
        "codebook_version_reassignment": plans_sql.CODEBOOK_VERSION_REASSIGNMENT_SQL,
        "nearest_prototype_classifier": plans_sql.NEAREST_PROTOTYPE_CLASSIFIER_SQL,
        "prototype_shift": plans_sql.PROTOTYPE_SHIFT_SQL,
        "prototype_distances": plans_sql.PROTOTYPE_DISTANCES_SQL,
        "som_neighbour_distances": plans_sql.SOM_NEIGHBOUR_DISTANCES_SQL,
        "observations_clean_load": sources_sql.CLEAN_OBSERVATIONS_SQL,
        "observations_upsert": sources_sql.CURRENT_OBSERVATIONS_SQL,
        "training_set_text_exchange": sources_sql.LABELLED_READINGS_SQL,
        "wave_csv_parse": sources_sql.WAVE_GOOD_LINES_SQL,
        "labelled_lines_parse": sources_sql.LABELLED_GOOD_LINES_SQL,
        "labelled_class_balance": sources_sql.LABELLED_CLASS_BALANCE_SQL,
        "csv_file_audit": sources_sql.CSV_FILE_AUDIT_SQL,
        "reorganize_truncated": plans_sql.REORGANIZE_TRUNCATED_SQL,
        "complete_missing_values": plans_sql.COMPLETED_READINGS_SQL,
        "band_block_means": plans_sql.BAND_BLOCK_MEANS_SQL,
        "row_cluster_sizes_by_model": plans_sql.CLUSTER_SIZES_BY_MODEL_SQL,
        "instrument_cluster_mix": plans_sql.INSTRUMENT_CLUSTER_MIX_SQL,
        "apply_saved_model_reorganize": plans_sql.SAVED_MODEL_REORGANIZE_SQL,
        "cluster_purity_by_model": plans_sql.PURITY_BY_MODEL_SQL,
        "labelled_cluster_accuracy": sources_sql.LABELLED_CLUSTER_ACCURACY_SQL,
        "cell_stream_assign_model": stream_sql.SCORED_SAMPLES_SQL,
        "cell_stream_block_stats": stream_sql.SAMPLE_BLOCK_TOTALS_SQL,
        "observation_stream_assign": stream_sql.CURRENT_OBSERVATION_SCORES_SQL,
        "cell_stream_assemble_rows": stream_sql.ASSEMBLED_ROWS_SQL,
        "cell_stream_with_lateness": stream_sql.ASSEMBLED_ROWS_WITHIN_A_DAY_SQL,
        "cell_stream_incomplete_samples": stream_sql.INCOMPLETE_SAMPLES_SQL,
    }
