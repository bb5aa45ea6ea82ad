"""``DataFrame -> DataFrame`` operators for trips, demand, weather, stations, polls, snapshots,
risk, tasks, the outbox, merges, forecasts and quality checks."""
