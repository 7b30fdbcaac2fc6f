SELECT * FROM {{lift_verdict}}
