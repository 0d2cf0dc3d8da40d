"""Reference SQL (DuckDB dialect) stating what deterministic jobs return.

Each constant is a complete query over views named after the input tables (``raw_logs``,
``raw_logs_bytes``, ``transfers``, ``fetch_attempts``, ``retry_attempts``,
``refetched_logs``, ``wallet_requests``, ``model_versions``). The tests run them in DuckDB over the same Parquet files and compare
with the Spark jobs. They are written independently of the Spark code: hex amounts are
decoded by DuckDB's own 128-bit integer casts rather than the jobs' two-limb conversion.
Default parameters match the jobs' defaults.
"""

from ..config import TOKEN_CONTRACT, TRANSFER_TOPIC

_C = TOKEN_CONTRACT.lower()
_T = TRANSFER_TOPIC.lower()

# Transfer events of the text landing, one copy per (block_number, log_index).
_EVENTS = f"""
ev AS (
  SELECT * FROM raw_logs
  WHERE lower(address) = '{_C}' AND lower(topics[1]) = '{_T}'
  QUALIFY row_number() OVER (PARTITION BY block_number, log_index ORDER BY landed_at) = 1
)"""

# Validation flags, decoded amount and first reject reason of every event in ``src``.
def _checked(src: str) -> str:
    return f"""
body AS (
  SELECT *,
    regexp_replace(data, '^0[xX]', '') AS d,
    ltrim(regexp_replace(data, '^0[xX]', ''), '0') AS sig
  FROM {src}
),
amt AS (
  SELECT *,
    coalesce(regexp_full_match(regexp_replace(transaction_hash, '^0[xX]', ''), '[0-9a-fA-F]{{64}}'), false) AS hash_ok,
    coalesce(len(topics) >= 3 AND regexp_full_match(regexp_replace(topics[2], '^0[xX]', ''), '[0-9a-fA-F]{{40,64}}'), false) AS sender_ok,
    coalesce(len(topics) >= 3 AND regexp_full_match(regexp_replace(topics[3], '^0[xX]', ''), '[0-9a-fA-F]{{40,64}}'), false) AS receiver_ok,
    coalesce(regexp_full_match(d, '[0-9a-fA-F]*'), false) AS data_ok,
    CASE WHEN sig = '' THEN 0::UHUGEINT WHEN length(sig) <= 32 THEN try_cast('0x' || sig AS UHUGEINT) END AS v
  FROM body
),
chk AS (
  SELECT *,
    CASE WHEN NOT data_ok THEN 'bad_data'
         WHEN length(sig) > 32 OR v >= 100000000000000000000::UHUGEINT THEN 'overflow'
         ELSE 'ok' END AS amount_status,
    CASE WHEN NOT hash_ok THEN 'bad_hash'
         WHEN NOT (sender_ok AND receiver_ok) THEN 'bad_topics'
         WHEN NOT data_ok THEN 'bad_data'
         WHEN length(sig) > 32 OR v >= 100000000000000000000::UHUGEINT THEN 'overflow' END AS reject_reason
  FROM amt
)"""


def _usd(v: str) -> str:
    # Exact v / 10^6 via integer division and remainder, no floating point.
    return f"CAST(CAST({v} // 1000000 AS VARCHAR) || '.' || lpad(CAST({v} % 1000000 AS VARCHAR), 6, '0') AS DECIMAL(20,6))"


# Decoded transfer rows of the valid events in ``chk``.
_DECODED = f"""
dec AS (
  SELECT block_number, log_index,
    '0x' || lower(regexp_replace(transaction_hash, '^0[xX]', '')) AS transaction_hash,
    '0x' || lower(right(regexp_replace(topics[2], '^0[xX]', ''), 40)) AS sender_address,
    '0x' || lower(right(regexp_replace(topics[3], '^0[xX]', ''), 40)) AS receiver_address,
    CAST(v AS DECIMAL(30,0)) AS raw_amount,
    {_usd('v')} AS adjusted_amount,
    {_usd('v')} AS amount_usd
  FROM chk WHERE reject_reason IS NULL
),
first AS (
  SELECT * FROM dec
  QUALIFY row_number() OVER (PARTITION BY block_number, transaction_hash ORDER BY log_index) = 1
)"""

TRANSFER_EVENT_FILTER_SQL = f"""
SELECT * FROM raw_logs WHERE lower(address) = '{_C}' AND lower(topics[1]) = '{_T}'
"""

LOG_RANGE_SCAN_SQL = f"""
SELECT * FROM raw_logs
WHERE block_number BETWEEN 0 AND 4611686018427387904
  AND lower(address) = '{_C}' AND lower(topics[1]) = '{_T}'
"""

DECODED_ADDRESSES_SQL = f"""
WITH {_EVENTS}
SELECT block_number, log_index,
  '0x' || lower(right(regexp_replace(topics[2], '0[xX]', '', 'g'), 40)) AS sender_address,
  '0x' || lower(right(regexp_replace(topics[3], '0[xX]', '', 'g'), 40)) AS receiver_address
FROM ev
"""

DECODED_RAW_AMOUNTS_SQL = f"""
WITH {_EVENTS}, {_checked('ev')}
SELECT block_number, log_index,
  CASE WHEN amount_status = 'ok' THEN CAST(v AS DECIMAL(30,0)) END AS raw_amount,
  amount_status
FROM chk
"""

SCALED_AMOUNTS_SQL = f"""
WITH {_EVENTS}, {_checked('ev')}
SELECT block_number, log_index, CAST(v AS DECIMAL(30,0)) AS raw_amount, {_usd('v')} AS adjusted_amount
FROM chk WHERE amount_status = 'ok'
"""

NORMALIZED_TX_HASHES_SQL = """
WITH h AS (
  SELECT block_number, log_index, '0x' || lower(regexp_replace(transaction_hash, '^0[xX]', '')) AS h FROM raw_logs
  UNION ALL
  SELECT block_number, log_index, '0x' || lower(hex(transaction_hash)) FROM raw_logs_bytes
)
SELECT block_number, log_index, max(h) AS transaction_hash FROM h GROUP BY ALL
"""

DECODED_TRANSFERS_SQL = f"""
WITH {_EVENTS}, {_checked('ev')}, {_DECODED}
SELECT * FROM dec
"""

REJECTED_LOGS_SQL = f"""
WITH {_EVENTS}, {_checked('ev')}
SELECT block_number, log_index, transaction_hash, topics, data, reject_reason
FROM chk WHERE reject_reason IS NOT NULL
"""

TRANSFER_SCHEMA_CHECKS_SQL = f"""
WITH {_EVENTS}, {_checked('ev')}
SELECT block_number, log_index, hash_ok, sender_ok, receiver_ok,
  amount_status = 'ok' AS amount_ok,
  hash_ok AND sender_ok AND receiver_ok AND amount_status = 'ok' AS valid
FROM chk
"""

FIRST_TRANSFER_PER_KEY_SQL = f"""
WITH {_EVENTS}, {_checked('ev')}, {_DECODED}
SELECT * FROM first
"""

NEW_TRANSFERS_SQL = f"""
WITH {_EVENTS}, {_checked('ev')}, {_DECODED}
SELECT * FROM first f
WHERE NOT EXISTS (
  SELECT 1 FROM transfers t WHERE t.block_number = f.block_number AND t.transaction_hash = f.transaction_hash
)
"""

NORMALIZED_BYTE_LOGS_SQL = """
SELECT block_number, log_index, address,
  '0x' || lower(hex(transaction_hash)) AS transaction_hash,
  list_transform(topics, lambda x: '0x' || lower(hex(x))) AS topics,
  '0x' || lower(hex(data)) AS data,
  landed_at
FROM raw_logs_bytes
"""

_BOTH = f"""
both_landings AS (
  SELECT block_number, log_index, address, transaction_hash, topics, data, landed_at, 0 AS src FROM raw_logs
  UNION ALL
  SELECT block_number, log_index, address, transaction_hash, topics, data, landed_at, 1 AS src
  FROM ({NORMALIZED_BYTE_LOGS_SQL})
),
merged AS (
  SELECT *, count(*) OVER (PARTITION BY block_number, log_index) AS copies
  FROM both_landings
  QUALIFY row_number() OVER (PARTITION BY block_number, log_index ORDER BY landed_at, src) = 1
)"""

MERGED_LOG_LANDINGS_SQL = f"""
WITH {_BOTH}
SELECT block_number, log_index, address, transaction_hash, topics, data, landed_at, copies FROM merged
"""

_COUNTS = f"""
{_BOTH},
flag AS (
  SELECT *, coalesce(lower(address) = '{_C}' AND lower(topics[1]) = '{_T}', false) AS is_event FROM merged
),
{_checked('flag')},
counts AS (
  SELECT block_number,
    count(*) AS logs_seen,
    count(*) FILTER (WHERE is_event) AS transfer_events,
    count(*) FILTER (WHERE is_event AND reject_reason IS NULL) AS decoded,
    count(*) FILTER (WHERE is_event AND reject_reason IS NOT NULL) AS rejected
  FROM chk GROUP BY block_number
)"""

INGEST_COUNTS_SQL = f"""
WITH {_COUNTS}
SELECT * FROM counts
"""

INGEST_RUN_TOTALS_SQL = f"""
WITH {_COUNTS},
dec AS (
  SELECT block_number, log_index, '0x' || lower(regexp_replace(transaction_hash, '^0[xX]', '')) AS transaction_hash
  FROM chk WHERE is_event AND reject_reason IS NULL
),
first AS (
  SELECT * FROM dec QUALIFY row_number() OVER (PARTITION BY block_number, transaction_hash ORDER BY log_index) = 1
),
ins AS (
  SELECT count(*) AS inserted FROM first f
  WHERE NOT EXISTS (SELECT 1 FROM transfers t WHERE t.block_number = f.block_number AND t.transaction_hash = f.transaction_hash)
)
SELECT
  (SELECT count(*) FROM raw_logs) + (SELECT count(*) FROM raw_logs_bytes) AS landed_rows,
  sum(logs_seen)::BIGINT AS logs_seen, sum(transfer_events)::BIGINT AS transfer_events,
  sum(decoded)::BIGINT AS decoded, sum(rejected)::BIGINT AS rejected,
  (sum(decoded) - (SELECT inserted FROM ins))::BIGINT AS duplicate,
  (SELECT inserted FROM ins) AS inserted
FROM counts
"""

TRANSFERS_SCAN_SQL = "SELECT * FROM transfers"

WHALE_TRANSFERS_SQL = """
SELECT transfer_id, block_number, transaction_hash, sender_address, receiver_address,
  CAST(adjusted_amount AS DOUBLE) AS amount_usd, ingested_at
FROM transfers WHERE adjusted_amount >= 50000
"""

WHALE_ALERTS_SQL = """
SELECT block_number, transaction_hash, sender_address, receiver_address,
  CAST(adjusted_amount AS DOUBLE) AS amount_usd, ingested_at
FROM transfers WHERE adjusted_amount >= 50000
ORDER BY block_number DESC, transfer_id DESC LIMIT 25
"""

LARGEST_TRANSFERS_SQL = """
SELECT * FROM transfers ORDER BY amount_usd DESC, transfer_id DESC LIMIT 25
"""

TRANSFERS_IN_TIME_RANGE_SQL = """
WITH period AS (SELECT max(ingested_at) + INTERVAL 1 MICROSECOND AS period_end FROM transfers)
SELECT t.* FROM transfers t, period
WHERE t.ingested_at >= period_end - INTERVAL 1 DAY AND t.ingested_at < period_end
ORDER BY t.ingested_at DESC, t.transfer_id DESC
"""

ERA_LABELS_SQL = """
SELECT transfer_id, block_number,
  CASE WHEN block_number // 1000000 BETWEEN 47 AND 51 THEN 'era_' || CAST(block_number // 1000000 AS VARCHAR) || 'm'
       ELSE 'default' END AS era
FROM transfers
"""

DUPLICATE_KEYS_SQL = """
SELECT block_number, transaction_hash, count(*) AS copies,
  min(transfer_id) AS first_transfer_id, max(transfer_id) AS last_transfer_id
FROM transfers GROUP BY ALL HAVING count(*) > 1
"""

TOTAL_RECORDS_SQL = "SELECT count(*) AS total_records FROM transfers"

ELIGIBLE_WALLETS_SQL = """
SELECT count(*) AS eligible_wallets FROM (
  SELECT sender_address FROM transfers GROUP BY ALL HAVING count(*) >= 2
)
"""

_PROFILES = """
profiles AS (
  SELECT sender_address AS wallet_address, count(*) AS tx_count,
    CAST(sum(adjusted_amount) AS DECIMAL(30,6)) AS total_volume_usd,
    CAST(sum(adjusted_amount) AS DOUBLE) / count(*) AS avg_tx_size
  FROM transfers GROUP BY ALL HAVING count(*) >= 2
)"""

WALLET_PROFILES_SQL = f"""
WITH {_PROFILES}
SELECT * FROM profiles
"""

PROFILES_BY_ACTIVITY_SQL = f"""
WITH {_PROFILES}
SELECT row_number() OVER (ORDER BY tx_count DESC, wallet_address) AS rank, * FROM profiles
"""

FEATURE_MATRIX_SQL = f"""
WITH {_PROFILES}
SELECT wallet_address, coalesce(CAST(tx_count AS DOUBLE), 0) AS tx_count,
  coalesce(CAST(total_volume_usd AS DOUBLE), 0) AS total_volume_usd,
  coalesce(avg_tx_size, 0) AS avg_tx_size
FROM profiles
"""

_FEATURES_LONG = f"""
{_PROFILES},
fm AS ({FEATURE_MATRIX_SQL.replace(f"WITH {_PROFILES}", "")}),
longf AS (
  SELECT 'tx_count' AS feature, tx_count AS x FROM fm
  UNION ALL SELECT 'total_volume_usd', total_volume_usd FROM fm
  UNION ALL SELECT 'avg_tx_size', avg_tx_size FROM fm
),
names AS (SELECT * FROM (VALUES ('tx_count'), ('total_volume_usd'), ('avg_tx_size')) v(feature))"""

FEATURE_SUMMARY_SQL = f"""
WITH {_FEATURES_LONG}
SELECT n.feature, count(l.x) AS count, avg(l.x) AS mean, stddev_samp(l.x) AS std, min(l.x) AS min,
  quantile_cont(l.x, 0.25) AS p25, quantile_cont(l.x, 0.5) AS p50, quantile_cont(l.x, 0.75) AS p75, max(l.x) AS max
FROM names n LEFT JOIN longf l USING (feature) GROUP BY n.feature
"""

_SCALER = f"""
{_FEATURES_LONG},
q AS (
  SELECT feature, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75
  FROM longf GROUP BY feature
),
scaler AS (
  SELECT n.feature, q25, median, q75, CASE WHEN q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END AS scale
  FROM names n LEFT JOIN q USING (feature)
)"""

ROBUST_SCALER_STATS_SQL = f"""
WITH {_SCALER}
SELECT * FROM scaler
"""

ROBUST_SCALED_FEATURES_SQL = f"""
WITH {_SCALER}
SELECT fm.wallet_address,
  (fm.tx_count - a.median) / a.scale AS tx_count,
  (fm.total_volume_usd - b.median) / b.scale AS total_volume_usd,
  (fm.avg_tx_size - c.median) / c.scale AS avg_tx_size
FROM fm, scaler a, scaler b, scaler c
WHERE a.feature = 'tx_count' AND b.feature = 'total_volume_usd' AND c.feature = 'avg_tx_size'
"""

TRAINING_GUARD_SQL = f"""
WITH {_PROFILES}
SELECT count(*) AS profiles, count(*) >= 50 AS enough FROM profiles
"""

_VALID = """
checked AS (
  SELECT request_id, wallet_address,
    coalesce(regexp_full_match(wallet_address, '0x[0-9a-fA-F]{40}'), false) AS is_valid
  FROM wallet_requests
),
wallets AS (SELECT DISTINCT lower(wallet_address) AS wallet FROM checked WHERE is_valid)"""

VALIDATED_WALLETS_SQL = f"""
WITH {_VALID}
SELECT request_id, wallet_address, is_valid, CASE WHEN is_valid THEN lower(wallet_address) END AS wallet_lower
FROM checked
"""

SENDER_TRANSFERS_SQL = f"""
WITH {_VALID}
SELECT * FROM transfers WHERE sender_address IN (SELECT wallet FROM wallets)
"""

_ANY_PROFILE = """
anyp AS (
  SELECT sender_address AS wallet_address, count(*) AS tx_count,
    CAST(sum(adjusted_amount) AS DECIMAL(30,6)) AS total_volume_usd,
    CAST(sum(adjusted_amount) AS DOUBLE) / count(*) AS avg_tx_size
  FROM transfers GROUP BY ALL
)"""

REQUEST_PROFILES_SQL = f"""
WITH {_VALID}, {_ANY_PROFILE}
SELECT w.wallet AS wallet_address, coalesce(p.tx_count, 0) AS tx_count,
  coalesce(p.total_volume_usd, 0)::DECIMAL(30,6) AS total_volume_usd, coalesce(p.avg_tx_size, 0) AS avg_tx_size
FROM wallets w LEFT JOIN anyp p ON p.wallet_address = w.wallet
"""

WALLET_LOOKUP_SQL = f"""
WITH {_VALID}, {_ANY_PROFILE}
SELECT c.request_id, c.wallet_address,
  CASE WHEN NOT c.is_valid THEN 'invalid_address' WHEN p.wallet_address IS NULL THEN 'not_found' ELSE 'found' END AS status,
  p.tx_count, p.total_volume_usd, p.avg_tx_size
FROM checked c LEFT JOIN anyp p ON c.is_valid AND p.wallet_address = lower(c.wallet_address)
"""

WALLET_ACTIVITY_SQL = f"""
WITH {_VALID}
SELECT w.wallet AS wallet_address, t.transfer_id, t.block_number,
  CASE WHEN t.sender_address = w.wallet AND t.receiver_address = w.wallet THEN 'self'
       WHEN t.sender_address = w.wallet THEN 'out' ELSE 'in' END AS direction,
  CASE WHEN t.sender_address = w.wallet THEN t.receiver_address ELSE t.sender_address END AS counterparty_address,
  t.adjusted_amount
FROM wallets w JOIN transfers t ON t.sender_address = w.wallet OR t.receiver_address = w.wallet
"""

INGEST_CHECKPOINT_SQL = """
SELECT coalesce(nullif(max(block_number), 0), 47025285) AS checkpoint FROM transfers
"""

CHAIN_TIP_SQL = "SELECT max(chain_tip) AS chain_tip FROM fetch_attempts"

NEXT_BLOCK_BATCH_SQL = f"""
WITH cp AS ({INGEST_CHECKPOINT_SQL}), tip AS ({CHAIN_TIP_SQL})
SELECT checkpoint + 1 AS from_block, least(chain_tip, checkpoint + 5) AS to_block,
  least(chain_tip, checkpoint + 5) - checkpoint AS blocks
FROM cp, tip WHERE checkpoint + 1 <= chain_tip
"""

FAILED_BLOCKS_SQL = """
SELECT block_number, count(*) AS attempts, min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at,
  arg_max(error, (attempted_at, attempt_id)) AS last_error
FROM fetch_attempts GROUP BY block_number HAVING count(*) FILTER (WHERE status = 'ok') = 0
"""

INGEST_PROGRESS_SQL = """
WITH pb AS (
  SELECT run_id, block_number, bool_or(status = 'ok') AS ok,
    sum(CASE WHEN status = 'ok' THEN logs_returned END) AS logs,
    min(attempted_at) AS first_at, max(attempted_at) AS last_at
  FROM fetch_attempts GROUP BY ALL
)
SELECT run_id, min(block_number) AS from_block, max(block_number) AS to_block,
  count(*) FILTER (WHERE ok) AS blocks_ok, count(*) FILTER (WHERE NOT ok) AS blocks_failed,
  coalesce(sum(logs), 0)::BIGINT AS logs_returned, min(first_at) AS started_at, max(last_at) AS finished_at
FROM pb GROUP BY run_id
"""

MODEL_METADATA_READ_SQL = """
WITH cur AS (SELECT * FROM model_versions ORDER BY model_version DESC LIMIT 1)
SELECT coalesce((SELECT model_version FROM cur), 'unknown') AS model_version,
  coalesce((SELECT trained_at FROM cur), 'unknown') AS trained_at,
  coalesce((SELECT row_count FROM cur), 0) AS row_count
"""

RETRAIN_SIGNAL_SQL = f"""
WITH e AS ({ELIGIBLE_WALLETS_SQL}), m AS ({MODEL_METADATA_READ_SQL})
SELECT eligible_wallets, row_count AS trained_on,
  CASE WHEN row_count <> 0 THEN (eligible_wallets - row_count)::DOUBLE / row_count END AS growth,
  row_count = 0 OR (eligible_wallets - row_count)::DOUBLE / row_count > 0.2 AS retrain
FROM e, m
"""

# Queries stamped with the run clock: ``$clock`` stands for the clock as an ISO-8601 text.

WHALE_ALERTS_FROM_LOGS_SQL_AT_CLOCK = f"""
WITH {_EVENTS}, {_checked('ev')}, {_DECODED}
SELECT block_number, transaction_hash, sender_address, receiver_address,
  CAST(adjusted_amount AS DOUBLE) AS amount_usd, TIMESTAMPTZ '$clock' AS ingested_at
FROM first WHERE adjusted_amount >= 50000
ORDER BY block_number DESC, log_index DESC LIMIT 25
"""

SYSTEM_STATS_SQL_AT_CLOCK = f"""
WITH t AS ({TOTAL_RECORDS_SQL}), e AS ({ELIGIBLE_WALLETS_SQL}), m AS ({MODEL_METADATA_READ_SQL})
SELECT total_records, eligible_wallets, model_version, trained_at AS model_trained_at,
  row_count AS model_wallets_trained_on, TIMESTAMPTZ '$clock' AS timestamp
FROM t, e, m
"""

# Rows a backfill of both landings appends, without transfer_id (new ids are free values).
BACKFILL_ROWS_SQL_AT_CLOCK = f"""
WITH {_BOTH},
evb AS (SELECT * FROM merged WHERE lower(address) = '{_C}' AND lower(topics[1]) = '{_T}'),
{_checked('evb')}, {_DECODED}
SELECT f.block_number, f.transaction_hash, f.sender_address, f.receiver_address, f.raw_amount,
  f.adjusted_amount, f.amount_usd, TIMESTAMPTZ '$clock' AS ingested_at, f.log_index
FROM first f
WHERE NOT EXISTS (
  SELECT 1 FROM transfers t WHERE t.block_number = f.block_number AND t.transaction_hash = f.transaction_hash
)
"""

WALLET_NET_FLOWS_SQL = """
WITH sides AS (
  SELECT sender_address AS wallet_address, receiver_address AS other, adjusted_amount AS sent, NULL AS received FROM transfers
  UNION ALL
  SELECT receiver_address, sender_address, NULL, adjusted_amount FROM transfers
)
SELECT wallet_address,
  count(sent) AS sent_count, CAST(coalesce(sum(sent), 0) AS DECIMAL(30,6)) AS sent_usd,
  count(received) AS received_count, CAST(coalesce(sum(received), 0) AS DECIMAL(30,6)) AS received_usd,
  CAST(coalesce(sum(received), 0) - coalesce(sum(sent), 0) AS DECIMAL(31,6)) AS net_usd,
  count(DISTINCT other) FILTER (WHERE other <> wallet_address) AS counterparties
FROM sides WHERE wallet_address IS NOT NULL GROUP BY wallet_address
"""

HOURLY_METRICS_SQL = """
SELECT to_timestamp(epoch_us(ingested_at) // 3600000000 * 3600) AS hour,
  count(*) AS transfers, CAST(sum(adjusted_amount) AS DECIMAL(30,6)) AS volume_usd,
  count(*) FILTER (WHERE adjusted_amount >= 50000) AS whale_transfers,
  CAST(coalesce(sum(adjusted_amount) FILTER (WHERE adjusted_amount >= 50000), 0) AS DECIMAL(30,6)) AS whale_volume_usd,
  count(DISTINCT sender_address) AS active_senders
FROM transfers WHERE ingested_at IS NOT NULL GROUP BY 1
"""

REPAIRED_TRANSFERS_SQL = """
SELECT *, 'era_' || (block_number // 1000000) || 'm' AS era FROM transfers
QUALIFY row_number() OVER (PARTITION BY block_number, transaction_hash ORDER BY transfer_id, ingested_at, log_index) = 1
"""

AUDITED_INGEST_SQL = f"""
WITH {_COUNTS},
landed_keys AS (
  SELECT DISTINCT block_number, '0x' || lower(regexp_replace(transaction_hash, '^0[xX]', '')) AS transaction_hash
  FROM chk WHERE is_event AND reject_reason IS NULL
),
per_block AS (
  SELECT block_number, count(*) AS keys_landed, count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM transfers t WHERE t.block_number = k.block_number AND t.transaction_hash = k.transaction_hash
  )) AS keys_missing
  FROM landed_keys k GROUP BY block_number
),
latest AS (
  SELECT block_number, logs_returned FROM fetch_attempts WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY attempted_at DESC, attempt_id DESC) = 1
),
joined AS (
  SELECT b.block_number, l.block_number IS NOT NULL AS fetched, coalesce(l.logs_returned, 0)::BIGINT AS logs_returned,
    coalesce(c.logs_seen, 0) AS logs_landed, coalesce(k.keys_landed, 0) AS keys_landed, coalesce(k.keys_missing, 0) AS keys_missing
  FROM (SELECT DISTINCT block_number FROM fetch_attempts WHERE block_number IS NOT NULL) b
  LEFT JOIN latest l USING (block_number) LEFT JOIN counts c USING (block_number) LEFT JOIN per_block k USING (block_number)
)
SELECT block_number, logs_returned, logs_landed, keys_landed, keys_missing,
  CASE WHEN NOT fetched THEN 'failed' WHEN logs_landed < logs_returned THEN 'incomplete'
       WHEN keys_missing > 0 THEN 'unstored' ELSE 'complete' END AS status
FROM joined
"""

RETRIED_BLOCKS_SQL = f"""
WITH tried AS (
  SELECT *, 1 AS pass FROM fetch_attempts UNION ALL SELECT *, 2 AS pass FROM retry_attempts
),
listed AS (
  SELECT block_number, CASE WHEN bool_or(status = 'ok') THEN 'recovered' ELSE 'failed' END AS status
  FROM tried WHERE block_number IS NOT NULL AND block_number NOT IN (
    SELECT block_number FROM fetch_attempts WHERE status = 'ok' AND block_number IS NOT NULL)
  GROUP BY block_number
),
blocks AS (
  SELECT * FROM listed UNION ALL
  SELECT DISTINCT block_number, 'late' FROM refetched_logs
  WHERE block_number IS NOT NULL AND block_number NOT IN (SELECT block_number FROM listed)
),
kept AS (
  SELECT * FROM refetched_logs WHERE block_number IN (SELECT block_number FROM blocks WHERE status <> 'failed')
  QUALIFY row_number() OVER (PARTITION BY block_number, log_index ORDER BY landed_at) = 1
),
ev AS (SELECT * FROM kept WHERE lower(address) = '{_C}' AND lower(topics[1]) = '{_T}'),
{_checked('ev')}, {_DECODED},
stored AS (
  SELECT block_number, count(*) AS n, sum(adjusted_amount) AS usd FROM first f
  WHERE NOT EXISTS (SELECT 1 FROM transfers t WHERE t.block_number = f.block_number AND t.transaction_hash = f.transaction_hash)
  GROUP BY block_number
),
latest AS (
  SELECT block_number, error FROM tried
  QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY pass DESC, attempted_at DESC, attempt_id DESC) = 1
)
SELECT b.block_number, b.status, coalesce(s.n, 0) AS inserted, CAST(coalesce(s.usd, 0) AS DECIMAL(30,6)) AS inserted_usd,
  CASE WHEN b.status = 'failed' THEN l.error END AS last_error
FROM blocks b LEFT JOIN stored s USING (block_number) LEFT JOIN latest l USING (block_number)
"""

# Without transfer_id and ingested_at, which depend on the run.
EVERY_NEW_EVENT_SQL = f"""
WITH {_BOTH},
ev AS (SELECT * FROM merged WHERE lower(address) = '{_C}' AND lower(topics[1]) = '{_T}'),
{_checked('ev')}, {_DECODED}
SELECT block_number, transaction_hash, sender_address, receiver_address, raw_amount, adjusted_amount, amount_usd, log_index
FROM dec d
WHERE NOT EXISTS (
  SELECT 1 FROM transfers t
  WHERE t.block_number = d.block_number AND t.transaction_hash = d.transaction_hash AND t.log_index = d.log_index)
"""

# Every window of 1,800 blocks that starts where a sender has a transfer; the busiest one counts.
WALLET_VELOCITY_SQL = """
WITH per_block AS (
  SELECT sender_address, block_number, count(*) AS n, sum(coalesce(adjusted_amount, 0)) AS usd FROM transfers GROUP BY ALL
), windows AS (
  SELECT *, sum(n) OVER ahead AS peak, sum(usd) OVER ahead AS peak_usd, sum(n) OVER (PARTITION BY sender_address) AS total
  FROM per_block
  WINDOW ahead AS (PARTITION BY sender_address ORDER BY block_number RANGE BETWEEN CURRENT ROW AND 1799 FOLLOWING)
)
SELECT sender_address AS wallet_address, total AS transaction_count, peak AS peak_transfers, block_number AS from_block, peak_usd
FROM windows
QUALIFY row_number() OVER (PARTITION BY sender_address ORDER BY peak DESC, block_number) = 1
"""

WALLET_STATEMENTS_SQL = """
WITH once AS (
  SELECT * FROM transfers
  QUALIFY row_number() OVER (PARTITION BY block_number, transaction_hash ORDER BY transfer_id) = 1
), entries AS (
  SELECT sender_address AS wallet_address, transfer_id, block_number, log_index,
    CASE WHEN sender_address = receiver_address THEN 'self' ELSE 'out' END AS direction,
    receiver_address AS counterparty_address,
    CASE WHEN sender_address = receiver_address THEN 0 ELSE -adjusted_amount END AS change_usd
  FROM once
  UNION ALL
  SELECT receiver_address, transfer_id, block_number, log_index, 'in', sender_address, adjusted_amount
  FROM once WHERE sender_address <> receiver_address
)
SELECT wallet_address, row_number() OVER history AS entry, transfer_id, block_number, direction, counterparty_address,
  change_usd, sum(change_usd) OVER history AS balance_usd
FROM entries
WINDOW history AS (PARTITION BY wallet_address ORDER BY block_number, log_index, transfer_id ROWS UNBOUNDED PRECEDING)
"""
