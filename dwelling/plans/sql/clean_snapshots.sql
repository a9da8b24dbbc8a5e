-- Clean listing rows before district repair.
SELECT * FROM clean
