"""Plans: the warehouse load (merges, incremental sync, backfill) and the named jobs that bind
operators to a folder of tables."""
