"""The jobs, one function per report or table: advisor, bench (benchmark
runs), census, income_model and star (the star-schema workload)."""
