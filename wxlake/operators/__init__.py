"""DataFrame -> DataFrame operators of the lake: validation, parsing,
conforming, table upkeep, storage analysis and analytics."""
