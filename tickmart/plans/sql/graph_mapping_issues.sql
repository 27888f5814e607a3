-- uses: alias_edges graph_alias_map
SELECT e.line_no, e.kind, e.alias, e.target, m.target AS final_target,
    CASE
        WHEN e.target <> m.target THEN 'overridden'
        WHEN EXISTS (FROM alias_edges later
            WHERE (later.kind, later.alias) = (e.kind, e.alias) AND later.line_no > e.line_no)
                THEN 'repeated'
        WHEN src_id NOT IN (SELECT node_id FROM graph_nodes)
            OR dst_id NOT IN (SELECT node_id FROM graph_nodes) THEN 'missing_node'
    END AS issue
FROM alias_edges e JOIN graph_alias_map m USING (kind, alias) JOIN graph_edges USING (line_no)
WHERE issue IS NOT NULL
