-- uses: split_counted
SELECT * FROM split_counted WHERE split_name = 'train'
