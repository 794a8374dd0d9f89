-- uses: unit_rows
SELECT * FROM unit_rows WHERE unit_status = 'AR'
