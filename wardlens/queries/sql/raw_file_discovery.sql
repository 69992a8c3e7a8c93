-- The latest delivery of each expected file that lies directly in a snapshot folder.
SELECT file_path, file_id,
       string_split(file_path, '/')[-2] AS snapshot_folder,
       split_part(snapshot_folder, '_', 3) || '-' || split_part(snapshot_folder, '_', 2) || '-01'
           AS snapshot_date,
       string_split(file_path, '/')[-1] AS source_file,
       replace(lower(source_file[:-5]), '-', '_') AS table_name,
       octet_length(file_bytes) AS size_bytes,
       count(*) OVER (PARTITION BY file_path) AS deliveries
FROM raw_files
WHERE regexp_full_match(snapshot_folder, 'hospitals_[^_]*_[^_]*')
  AND source_file IN ('Hospital_General_Information.csv',
                      'Complications_and_Deaths-Hospital.csv',
                      'HCAHPS-Hospital.csv',
                      'Healthcare_Associated_Infections-Hospital.csv',
                      'Timely_and_Effective_Care-Hospital.csv',
                      'Unplanned_Hospital_Visits-Hospital.csv',
                      'Medicare_Hospital_Spending_Per_Patient-Hospital.csv')
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY delivered_at DESC, file_id DESC) = 1
