SELECT pdf_path, size_bytes, page_count FROM report_files
