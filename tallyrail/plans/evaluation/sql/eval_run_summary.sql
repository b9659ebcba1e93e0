WITH {{run_summaries}}
SELECT * FROM run_summaries
