-- uses: clean_titles graph_alias_map
SELECT silver_path, kind, alias, target,
    (row_number() OVER (PARTITION BY silver_path, kind ORDER BY alias_rank))::INT AS hit_no
FROM clean_titles JOIN graph_alias_map ON contains(lower(standardized_title), lower(alias))
