"""Declared schemas of the report documents and the tables the jobs write."""

from __future__ import annotations

GENE = "struct<point:string,genotype:string>"
ITEM = f"struct<_id:string,name:string,result:string,changeBriefResult:string,myGnePoint:array<{GENE}>>"
DISEASE = (
    "struct<_id:string,name:string,multiple:string,lrNum:string,mutationAdvice:string,"
    f"resultAdvice:string,myGnePoint:array<{GENE}>>"
)
CATEGORY = (
    "struct<_id:string,name:string,result:string,changeBriefResult:string,"
    f"myGnePoint:array<{GENE}>,fitnessResultDetails:array<{ITEM}>>"
)
RESULT_DETAIL = (
    "struct<"
    f"diseaseResult:struct<highDiseaseResultDetails:array<{DISEASE}>,avgDiseaseResultDetails:array<{DISEASE}>,"
    f"lowDiseaseResultDetails:array<{DISEASE}>>,"
    f"drugResult:struct<drugResultDetails:array<{ITEM}>>,"
    f"traitResult:struct<traitResultDetails:array<{ITEM}>>,"
    f"inheritedResult:struct<inheritedResultDetails:array<{ITEM}>>,"
    f"nutritionResult:struct<nutritionResultDetails:array<{ITEM}>>,"
    f"fitnessResult:struct<fitnessCategoryResults:array<{CATEGORY}>>>"
)
# Column-list form, accepted directly by DataFrameReader.schema.
REPORT_DDL = f"_id string, barCode string, productId string, creationTime timestamp, resultDetail {RESULT_DETAIL}"

LOG_DOCUMENT_DDL = (
    "uniq_id string, type string, barcode string, item_id string, content string, date timestamp"
)
REMOVAL_SUMMARY_DDL = "barcode string, count int, items array<string>, date timestamp"
RESULT_RATIO = "array<struct<result:string,count:bigint,ratio:double>>"
DISTRIBUTION_JSON_DDL = f"id string, name string, retioCount bigint, resultRetios {RESULT_RATIO}"
