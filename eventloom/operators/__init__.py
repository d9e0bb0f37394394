"""DataFrame operators: interval joins, sessions, stitching, changelogs and log hygiene."""
