SELECT entry_id,
       coalesce(year, '') AS year, coalesce(pdf_path, '') AS pdf_path, coalesce(pages, '') AS pages,
       coalesce(table_name, '') AS table_name, coalesce(pillar, '') AS pillar,
       coalesce(category, '') AS category, coalesce(notes, '') AS notes
FROM report_manifest
