-- uses: raw lines
-- A replay from the earliest offset: every retained message again.
SELECT "partition", "offset", line FROM lines
