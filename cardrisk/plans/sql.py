"""Shared building blocks of the DuckDB expected-result SQL that tests compare jobs with.

Each statement reads the raw tables ``card_txns``, ``cardholders`` and
``txn_feed`` and states independently, in plain SQL, what a job returns. The fragments
here are common table expressions that several statements start from.
"""

# transaction_time of a history row: date text before the first space, one space, time
# text; one- or two-digit fields; NULL when anything is missing or invalid.
HISTORY_TIME = """
CASE WHEN regexp_full_match(split_part(trans_date, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND regexp_full_match(trans_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
     THEN try_strptime(split_part(trans_date, ' ', 1) || ' ' || trans_time, '%Y-%m-%d %H:%M:%S') END
"""

# haversine kilometres, a capped at 1, for the four named columns
def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(sin(radians({lat2} - {lat1}) / 2) * sin(radians({lat2} - {lat1}) / 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * sin(radians({lon2} - {lon1}) / 2) * sin(radians({lon2} - {lon1}) / 2))"
    )
    capped = f"(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"(6371.0 * 2 * atan2(sqrt({capped}), sqrt(1 - {capped})))"


# one row per history row with its transaction time
TXNS_WITH_TIME = f"""
txns AS (SELECT *, {HISTORY_TIME} AS transaction_time FROM card_txns)
"""

# one row per trans_num
UNIQUE_TXNS = f"""
utx AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, {HISTORY_TIME} AS transaction_time,
           row_number() OVER (PARTITION BY trans_num) AS rn
    FROM card_txns) WHERE rn = 1)
"""

# training feature rows (history x cardholder records), with cc_num and transaction_time
TRAINING_FEATURES = f"""
{TXNS_WITH_TIME},
tf AS (
  SELECT t.trans_num, CAST(t.cc_num AS VARCHAR) AS cardNum,
         round(datediff('day', h.dob, CAST(t.transaction_time AS DATE)) / 365.0, 2) AS age,
         t.category, replace(t.merchant, '"', '') AS merchant,
         round({haversine('h.lat', 'h.long', 't.merch_lat', 't.merch_long')}, 2) AS distance,
         t.amt, t.is_fraud, t.cc_num, t.transaction_time
  FROM txns t JOIN cardholders h ON t.cc_num = h.cc_num)
"""

# labelled rows with a complete feature vector, and their split
SPLIT_ROWS = f"""
{TRAINING_FEATURES},
lab AS (
  SELECT *, CAST(CAST('0x' || substr(md5('42:' || trans_num), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM tf
  WHERE is_fraud IN (0, 1) AND age IS NOT NULL AND distance IS NOT NULL AND amt IS NOT NULL),
train AS (SELECT * FROM lab WHERE bucket < 70),
test AS (SELECT * FROM lab WHERE bucket >= 70)
"""

_FIELD = '"[^"]*(?:""[^"]*)*"|[^,"]*'

# every feed line with its unquoted fields and reject reason (NULL when valid)
CLASSIFIED_FEED = f"""
fsplit AS (
  SELECT feed_seq, received_at, value,
         CASE WHEN regexp_full_match(value, '(?:{_FIELD})(?:,(?:{_FIELD}))*')
              THEN list_transform(regexp_extract_all(',' || value, ',({_FIELD})', 1),
                     lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END)
         END AS fields
  FROM txn_feed),
fclass AS (
  SELECT *,
    CASE WHEN regexp_full_match(value, '\\s*') THEN 'blank'
         WHEN coalesce(fields[1], split_part(value, ',', 1)) = 'cc_num' THEN 'header'
         WHEN fields IS NULL OR len(fields) <> 12 THEN 'field_count'
         WHEN NOT regexp_full_match(trim(fields[1]), '[0-9]+') OR try_cast(trim(fields[1]) AS BIGINT) IS NULL THEN 'card'
         WHEN NOT coalesce(regexp_full_match(trim(fields[10]), '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)'), false) THEN 'amount'
         WHEN NOT coalesce(regexp_full_match(trim(fields[11]), '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)'), false)
           OR NOT coalesce(regexp_full_match(trim(fields[12]), '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)'), false)
              THEN 'coordinates'
    END AS reason
  FROM fsplit),
lines AS (
  SELECT feed_seq, received_at,
         CAST(trim(fields[1]) AS BIGINT) AS cc_num,
         nullif(fields[2], '') AS first, nullif(fields[3], '') AS last,
         nullif(fields[4], '') AS trans_num, nullif(fields[5], '') AS trans_date,
         nullif(fields[6], '') AS trans_time, nullif(fields[7], '') AS unix_time,
         nullif(fields[8], '') AS category, nullif(fields[9], '') AS merchant,
         CAST(trim(fields[10]) AS DOUBLE) AS amt,
         CAST(trim(fields[11]) AS DOUBLE) AS merch_lat,
         CAST(trim(fields[12]) AS DOUBLE) AS merch_long
  FROM fclass WHERE reason IS NULL)
"""

# wall-clock event time of a parsed feed line: first ten characters as yyyy-MM-dd + time
FEED_TIME = """
CASE WHEN regexp_full_match(substr(trans_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND regexp_full_match(trans_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
     THEN try_strptime(substr(trans_date, 1, 10) || ' ' || trans_time, '%Y-%m-%d %H:%M:%S') END
"""

# scoring feature rows of the parsed lines (line x cardholder records)
SCORING_FEATURES = f"""
{CLASSIFIED_FEED},
sf AS (
  SELECT CAST(l.cc_num AS VARCHAR) AS cardNum, l.trans_num,
         l.transaction_time, h.first, h.last,
         round(datediff('day', h.dob, CAST(l.transaction_time AS DATE)) / 365.0, 2) AS age,
         l.category, replace(l.merchant, '"', '') AS merchant,
         round({haversine('h.lat', 'h.long', 'l.merch_lat', 'l.merch_long')}, 2) AS distance,
         l.amt, l.feed_seq, l.received_at, l.cc_num, h.updated_at
  FROM (SELECT *, {FEED_TIME} AS transaction_time FROM lines) l
  JOIN cardholders h ON l.cc_num = h.cc_num)
"""
