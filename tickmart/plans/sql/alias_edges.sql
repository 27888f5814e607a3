-- uses: current_nodes
SELECT e.line_no, if(relation = 'maps_to_factor', 'factor', 'sector') AS kind,
    coalesce(s.label, replace(src_id, 'ENTITY::', '')) AS alias,
    coalesce(d.label, replace(dst_id, upper(kind) || '::', '')) AS target
FROM graph_edges e LEFT JOIN current_nodes s ON s.node_id = src_id
LEFT JOIN current_nodes d ON d.node_id = dst_id
WHERE relation IN ('maps_to_factor', 'maps_to_sector') AND alias <> ''
