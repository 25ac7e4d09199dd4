SELECT msg_partition, msg_offset, len(reasons) = 0 AS accepted, reasons, unknown_fields
FROM strict_verdicts
