SELECT file_path, octet_length(content) AS size_bytes, md5(content) AS md5, modified_at
FROM landing_files WHERE starts_with(file_path, 'delta/')
