"""DuckDB SQL equivalents of the queries in `tideweir.plans.mail`, where expressible in SQL."""

USER_ROW_FUNCTION = """
    SELECT email_id::VARCHAR AS message_id, coalesce(message, '') AS message_body,
           length(coalesce(message, ''))::INTEGER AS body_length
    FROM emails
"""
