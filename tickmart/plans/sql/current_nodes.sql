-- The last line of each graph node.
FROM graph_nodes QUALIFY line_no = max(line_no) OVER (PARTITION BY node_id)
