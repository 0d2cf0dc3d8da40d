"""Run one job from the command line.

    python -m ledgerspark <job> --tables <folder> [--output <new folder>] [--show N]
                          [--master local[8]] [--clock 2026-07-20T00:00:00+00:00]
                          [--param NAME=VALUE ...]

``--tables`` names the folder of input tables; for ``transfers_in_block_range`` it names an
era-partitioned store folder instead. The job's result is written as Parquet to ``--output`` (which must not exist yet) or its
first rows are printed. ``python -m ledgerspark --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from .plans import ingest, logs, model, status, stored, streams, wallets
from .session import CLOCK_CONF, build_session

JOBS = {
    "whale_alerts_from_logs": logs.whale_alerts_from_logs,
    "transfer_event_filter": logs.transfer_event_filter_job,
    "log_range_scan": logs.log_range_scan,
    "decode_addresses": logs.decode_addresses_job,
    "decode_raw_amounts": logs.decode_raw_amounts_job,
    "scale_amounts": logs.scale_amounts_job,
    "normalize_tx_hashes": logs.normalize_tx_hashes,
    "normalize_byte_logs": logs.normalize_byte_logs_job,
    "merge_log_landings": logs.merge_log_landings_job,
    "decode_transfers": logs.decode_transfers_job,
    "enforce_transfer_schema": logs.enforce_transfer_schema_job,
    "rejected_logs": logs.rejected_logs_job,
    "dedup_first_transfer": logs.dedup_first_transfer_job,
    "stamp_transfers": logs.stamp_transfers_job,
    "new_transfers": logs.new_transfers_job,
    "backfill_transfers": ingest.backfill_transfers,
    "incremental_ingest": ingest.incremental_ingest,
    "catch_up_ingest": ingest.catch_up_ingest,
    "idempotent_append": ingest.idempotent_append,
    "era_partitioned_write": ingest.era_partitioned_write,
    "ingest_counts": ingest.ingest_counts_job,
    "ingest_run_totals": ingest.ingest_run_totals,
    "ingest_checkpoint": ingest.ingest_checkpoint_job,
    "chain_tip": ingest.chain_tip_job,
    "next_block_batch": ingest.next_block_batch_job,
    "failed_blocks": ingest.failed_blocks_job,
    "ingest_progress": ingest.ingest_progress_job,
    "ingest_every_event": ingest.ingest_every_event,
    "retry_failed_blocks": ingest.retry_failed_blocks,
    "audit_ingest": ingest.audit_ingest,
    "stream_ingest": streams.stream_ingest,
    "stream_whale_alerts": streams.stream_whale_alerts,
    "stream_ingest_counts": streams.stream_ingest_counts,
    "transfers_scan": stored.transfers_scan,
    "whale_transfers": stored.whale_transfers_job,
    "whale_alerts": stored.whale_alerts_job,
    "largest_transfers": stored.largest_transfers_job,
    "transfers_in_time_range": stored.transfers_in_time_range_job,
    "hourly_metrics": stored.hourly_metrics_job,
    "repair_stored_transfers": stored.repair_stored_transfers,
    "duplicate_audit": stored.duplicate_audit_job,
    "transfers_in_block_range": stored.transfers_in_block_range,
    "validate_wallets": wallets.validate_wallets_job,
    "sender_transfers": wallets.sender_transfers_job,
    "wallet_lookup": wallets.wallet_lookup_job,
    "request_profiles": wallets.request_profiles_job,
    "wallet_activity": wallets.wallet_activity_job,
    "wallet_net_flows": wallets.wallet_net_flows_job,
    "wallet_velocity": wallets.wallet_velocity_job,
    "wallet_statements": stored.wallet_statements,
    "wallet_profiles": wallets.wallet_profiles_job,
    "eligible_wallets": wallets.eligible_wallets_job,
    "total_records": wallets.total_records_job,
    "profiles_by_activity": wallets.profiles_by_activity_job,
    "feature_matrix": wallets.feature_matrix_job,
    "feature_summary": wallets.feature_summary_job,
    "training_guard": wallets.training_guard,
    "robust_scaler_fit": model.robust_scaler_fit_job,
    "approx_robust_scaler_fit": model.approx_robust_scaler_fit_job,
    "robust_scale": model.robust_scale_job,
    "isolation_forest_fit": model.isolation_forest_fit_job,
    "anomaly_scores": model.anomaly_scores_job,
    "anomaly_threshold": model.anomaly_threshold_job,
    "approx_anomaly_threshold": model.approx_anomaly_threshold_job,
    "classify_wallets": model.classify_wallets_job,
    "train_wallet_model": model.train_wallet_model,
    "model_save_load": model.model_save_load,
    "model_metadata": model.model_metadata_job,
    "score_all_senders": model.score_all_senders,
    "refresh_wallet_risk": model.refresh_wallet_risk,
    "rescore_active_wallets": model.rescore_active_wallets,
    "wallet_risk": model.wallet_risk,
    "system_stats": status.system_stats_job,
    "retrain_signal": status.retrain_signal_job,
    "model_metadata_read": status.model_metadata_read_job,
    "retrain_if_grown": model.retrain_if_grown,
}


def _params(pairs: list[str]) -> dict:
    """NAME=VALUE pairs as keyword arguments; integer values become ints."""
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        out[name] = int(value) if value.lstrip("-").isdigit() else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("--tables", help="folder holding the input tables")
    parser.add_argument("--output", help="new folder to write the result to, as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--clock", help="pinned run time (ISO-8601) for ingestion and scoring stamps")
    parser.add_argument(
        "--param",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="keyword argument of the job, e.g. model_root=/data/models or batch_size=20 (repeatable)",
    )
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.tables:
        parser.error("--tables is required")
    spark = build_session(args.master)
    if args.clock:
        spark.conf.set(CLOCK_CONF, args.clock)
    result = JOBS[args.job](spark, args.tables, **_params(args.param))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
