-- Base asset of every landed pair: text before the first '/'.
SELECT DISTINCT symbol, split_part(symbol, '/', 1) AS base FROM bar_responses
