"""Default parameters of the pipeline.

Every job takes these as keyword arguments; the values here are only defaults.
"""

from decimal import Decimal

# Token contract whose Transfer events are ingested (compared ignoring letter case).
TOKEN_CONTRACT = "0x5AfE0c1d7C2e94B3a8F6d0E1b2c3D4e5F60718a9"
# keccak256("Transfer(address,address,uint256)"), the first topic of an ERC-20 Transfer event.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
# The token has 6 decimals: 1 USD is 10^6 base units.
TOKEN_DECIMALS = 6
# Ingestion starts at this block when the stored table is empty.
FIRST_BLOCK = 47_025_286
# Blocks covered by one scheduled ingest run.
BLOCKS_PER_RUN = 5
# Blocks of one run when ingestion has a long way to the chain tip.
CATCH_UP_HEIGHTS = 10_000
# Runs whose logs are decoded together while catching up.
RUNS_AHEAD = 200
# Blocks per era partition of the stored table, and the eras that get a named partition.
BLOCKS_PER_ERA = 1_000_000
NAMED_ERAS = (47, 48, 49, 50, 51)
DEFAULT_ERA_LABEL = "default"

# Whale alerts: transfers of at least this many USD, newest first.
WHALE_THRESHOLD_USD = Decimal("50000")
WHALE_DEFAULT_LIMIT = 25
WHALE_MAX_LIMIT = 100
LARGEST_DEFAULT_N = 25

# Wallet model.
MIN_TRANSFERS_PER_PROFILE = 2
MIN_TRAINING_PROFILES = 50
CONTAMINATION = 0.05
N_ESTIMATORS = 200
MAX_SAMPLES = 256
RANDOM_STATE = 42
FEATURES = ("tx_count", "total_volume_usd", "avg_tx_size")
RETRAIN_GROWTH = 0.2

# Labels of the risk table.
LABEL_ANOMALY = "SUSPICIOUS_HIGH_VELOCITY_ANOMALY"
LABEL_STANDARD = "STANDARD_RETAIL_USER"

# Amounts of 10^20 base units or more do not fit the stored decimal(20,6) USD column.
MAX_RAW_AMOUNT_EXCLUSIVE = 10**20
