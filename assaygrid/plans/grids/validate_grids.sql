WITH ${grids}
SELECT * FROM verdicts
