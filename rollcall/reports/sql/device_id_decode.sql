SELECT device_hex, events,
    CAST(high - (high >> 63 << 64) AS BIGINT) AS high_half,
    CAST(low - (low >> 63 << 64) AS BIGINT) AS low_half,
    CAST(((high_half % 1000 * (1::HUGEINT << 64) + low_half) % 1000 + 1000) % 1000 AS BIGINT)
        AS signed_bucket,
    CAST((high % 1000 * (1::HUGEINT << 64) + low) % 1000 AS BIGINT) AS unsigned_bucket
FROM (
    SELECT lower(hex(device_id)) AS device_hex, count(*) AS events,
        CASE WHEN length(device_hex) = 32 THEN ('0x' || device_hex[:16])::UBIGINT::HUGEINT END AS high,
        CASE WHEN length(device_hex) = 32 THEN ('0x' || device_hex[17:])::UBIGINT::HUGEINT END AS low
    FROM account_export_events WHERE device_id IS NOT NULL
    GROUP BY device_id
)
