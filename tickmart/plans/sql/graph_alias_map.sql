-- uses: alias_edges
SELECT kind, alias, arg_max(target, line_no) AS target,
    (row_number() OVER (PARTITION BY kind ORDER BY length(alias) DESC,
        min(line_no)))::INT AS alias_rank
FROM alias_edges
GROUP BY kind, alias
