"""DataFrame -> DataFrame building blocks: readings, rollups, cities,
indicators, series, feeds, device messages, accounts and providers."""
