"""DataFrame -> DataFrame operators: star join, KPIs, data checks, report shaping."""
