"""Jobs that keep the warehouse tables up to date: full builds, incremental loads and backfills."""
