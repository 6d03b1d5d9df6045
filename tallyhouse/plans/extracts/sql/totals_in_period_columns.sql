-- uses: fiscal_consumption
SELECT societyId, yearMonth, COLUMNS('^fy_') FROM fiscal_consumption WHERE yearMonth IS NOT NULL
