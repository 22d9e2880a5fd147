-- uses: recalls_bronze
SELECT recalls_bronze.*, year(make_timestamp(epoch_us(modified_at)))::INT AS landed_year
FROM recalls_bronze JOIN notice_files ON path = source_file
