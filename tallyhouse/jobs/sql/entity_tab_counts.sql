-- uses: report_pack
SELECT * FROM report_pack WHERE destination = 'entities'
