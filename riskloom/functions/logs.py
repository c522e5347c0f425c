"""SQL expressions for classifying container log lines."""

# Maps a container name to its service; the first match wins and unmatched names yield null.
SERVICE_NAME_EXPR = """CASE
    WHEN contains(container.name, 'spark-') THEN 'spark'
    WHEN container.name = 'producer' THEN 'producer'
    WHEN contains(container.name, 'kafka-') THEN 'kafka'
    WHEN container.name = 'model-server' THEN 'model-server' END"""

# True if the message contains an error keyword (ASCII case-insensitive).
IS_ERROR_MESSAGE = "coalesce(message RLIKE '(?i)exception|error|terminated', false)"
