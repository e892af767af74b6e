SELECT m.entry_id, coalesce(m.year, '') AS year, coalesce(m.pdf_path, '') AS pdf_path,
       coalesce(m.pages, '') AS pages, coalesce(m.table_name, '') AS table_name,
       CASE WHEN NOT EXISTS (SELECT 1 FROM report_files f WHERE f.pdf_path = coalesce(m.pdf_path, '')) THEN 'missing_document'
            WHEN coalesce(m.pages, '') = ''
              OR regexp_replace(coalesce(m.pages, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = '?'
            THEN 'pages_unknown'
            ELSE 'ready' END AS status
FROM report_manifest m
