-- uses: pending_silver_files
SELECT source AS loader, silver_path, false AS is_new FROM load_ledger
UNION
SELECT source, silver_path, true FROM pending_silver_files WHERE timing = 'due'
